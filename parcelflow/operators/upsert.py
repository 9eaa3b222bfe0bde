"""Keyed upserts between DataFrames.

* `upsert_rows`: insert new keys, replace existing ones (one row per key).
* `upsert_columns`: set only the supplied columns, even to NULL; other columns
  keep their values and new keys get NULL in them.

Stored tables take keyed upserts through `parcelflow.sources.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, updates: DataFrame, key: list[str], order: list | None = None) -> DataFrame:
    """Rows of `updates` replace rows of `target` with the same key; one row per key.

    Within `updates`, `order` (descending preference) picks the row kept for a
    repeated key; without it the greatest row wins so the result is repeatable.
    """
    cols = target.columns
    u = updates.select(*cols).withColumn("_src", F.lit(0))
    t = target.select(*cols).withColumn("_src", F.lit(1))
    rest = [c for c in cols if c not in key]
    ordering = [F.col("_src")] + (order or [F.col(c).desc_nulls_last() for c in rest])
    w = Window.partitionBy(*key).orderBy(*ordering)
    return (u.unionByName(t).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn", "_src"))


def upsert_columns(target: DataFrame, patch: DataFrame, key: list[str]) -> DataFrame:
    """Set the patch's non-key columns by key; a NULL in the patch clears the value.

    Implemented as one full outer join, so the patch's keys that are new to
    the target are inserted with NULL in the unpatched columns.
    """
    patched = [c for c in patch.columns if c not in key]
    p = patch.select(*[F.col(c).alias(f"_p_{c}") for c in patch.columns]).withColumn("_p_present", F.lit(True))
    cond = [target[k].eqNullSafe(p[f"_p_{k}"]) for k in key]
    joined = target.join(p, cond, "full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.coalesce(F.col(f"_p_{c}"), target[c]).alias(c))
        elif c in patched:
            out.append(F.when(F.col("_p_present"), F.col(f"_p_{c}")).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    extra = [F.col(f"_p_{c}").alias(c) for c in patched if c not in target.columns]
    return joined.select(*out, *extra)
