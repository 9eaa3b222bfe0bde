"""Readers for delivered roll files: delimited text and fixed-width lines.

Each reader returns `source_file` (the file's base name, as listed in the
manifest) followed by the layout's string fields, which is also the shape of
the staged `*_lines` tables, so the same load code runs on either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.layouts import SF_MAILING_SLICES, string_schema


def _with_source_file(df: DataFrame, fields: list[str]) -> DataFrame:
    return df.select(F.col("_metadata.file_name").alias("source_file"), *fields)


def scan_delimited(spark: SparkSession, paths: str | list[str], fields: list[str],
                   sep: str) -> DataFrame:
    """Headerless delimited files with a fixed all-string schema.

    Quoting is off, so a stray quote cannot swallow the following fields, and
    fields keep their surrounding whitespace for the cleaning step.
    """
    df = (spark.read
          .schema(string_schema(fields))
          .option("sep", sep)
          .option("header", "false")
          .option("quote", "")
          .option("escape", "")
          .option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(paths))
    return _with_source_file(df, fields)


def scan_tsv(spark: SparkSession, paths, fields: list[str]) -> DataFrame:
    """Headerless tab-separated files (Alameda roll, San Francisco extracts)."""
    return scan_delimited(spark, paths, fields, "\t")


def scan_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Whole text lines with their file name: (source_file, line)."""
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))


def slice_fixed_width(lines: DataFrame, slices=SF_MAILING_SLICES, line_col: str = "line") -> DataFrame:
    """Cut fixed-width fields out of whole lines by (name, 1-based start, length)."""
    line = F.col(line_col)
    return lines.select(*[F.substring(line, start, length).alias(name) for name, start, length in slices])


def scan_manifest_files(spark: SparkSession, manifest: DataFrame, root: str, layout: str,
                        fields: list[str]) -> DataFrame:
    """Read every file of one layout named by the manifest under `root` in one scan.

    The manifest is metadata (one row per delivered file), so listing its file
    names on the driver is cheap; the files themselves are read in parallel. A
    file without a separator has the usual one of its layout.
    """
    rows = manifest.filter(F.col("layout") == layout).select("file_name", "separator").collect()
    if not rows:
        return spark.createDataFrame([], string_schema(["source_file", *fields]))
    files: dict[str, list[str]] = {}
    for r in rows:
        sep = r["separator"] or (";" if layout.startswith("semicolon") else "\t")
        files.setdefault(sep, []).append(f"{root}/{r['file_name']}")
    return reduce(DataFrame.unionByName, [scan_delimited(spark, paths, fields, sep) for sep, paths in files.items()])
