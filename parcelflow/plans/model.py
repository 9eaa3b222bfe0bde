"""Sale-model jobs: features, split, fit (saved), scores, error and signals."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import history as H
from parcelflow.operators import model as M
from parcelflow.plans.inputs import roll_calendar, roll_info
from parcelflow.session import lasting_dir, reliable_checkpoint
from parcelflow.sources.store import TableSpec, TableStore

# Snapshot the model trains on: it must have a next snapshot, so labels exist.
TRAIN_DATE = "2022-05-01"
MODEL_TABLES = {"sale_scores": TableSpec(("user", "item")), "sale_model": TableSpec(("path",)),
                "sale_error": TableSpec(("n",))}


def sale_feature_rows(spark: SparkSession, tables_dir: str, date: str = TRAIN_DATE) -> DataFrame:
    """The change flags and sale label of every parcel seen by the snapshot `date`.

    They depend on rows up to the snapshot after it, in counties that have one at
    `date`; all other rows are filtered out before the history is built.
    """
    calendar = roll_calendar(spark, tables_dir)
    here = calendar.filter(F.col("source_info_date") == date).collect()      # at most one row per county
    last = {r["county"]: r["next_date"] or date for r in here}
    needed = reduce(lambda a, b: a | b, [(F.col("county") == c) & (F.col("source_info_date") <= d)
                                         for c, d in last.items()], F.lit(False))
    features = H.parcel_features(roll_info(spark, tables_dir).filter(needed), columns=M.SALE_FEATURE_LISTS,
                                 calendar=spark.createDataFrame(here, calendar.schema))
    return M.sale_features(features, date)


def sale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_feature_rows(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.train_test_split(sale_feature_rows(spark, tables_dir))


class SaleModelRun:
    """The saved sale model and the scores it gives to each cell of flags.

    All scoring jobs over the same tables use one model: the first run fits it
    on the train rows and saves it with its scores, later ones load these.
    `folder` names where it is kept.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None):
        self.spark, self.tables_dir = spark, tables_dir
        self.folder = folder or lasting_dir(spark, "sale_model", tables_dir)
        self.store = TableStore(spark, os.path.join(self.folder, "tables"))
        self._rows: DataFrame | None = None
        if not self.store.has("sale_scores"):
            self._fit()
        self.path = self.store.read("sale_model").first()["path"]
        self.scores = self.store.read("sale_scores")

    def split_rows(self) -> DataFrame:
        """The feature rows with their cell and side of the split, computed once for a run."""
        if self._rows is None:
            self._rows = reliable_checkpoint(M.with_split(sale_feature_rows(self.spark, self.tables_dir)))
        return self._rows

    def _fit(self) -> None:
        """Save the model in a new folder, then make it known together with its scores."""
        train = self.split_rows().filter("is_train")
        path = os.path.join(self.folder, "models", uuid.uuid4().hex[:12])
        M.fit_sale_model(train).write().save(path)
        self.store.commit(MODEL_TABLES, replacements={
            "sale_scores": M.cell_scores(ALSModel.load(path), train),
            "sale_model": self.spark.createDataFrame([(path,)], "path string")})

    def scored_test(self) -> DataFrame:
        return M.score_rows(self.scores, self.split_rows().filter(~F.col("is_train"))).select(
            "county", "parcel_id", "user", "item", F.col(M.LABEL).cast("int").alias(M.LABEL), "prediction")

    def record_error(self) -> DataFrame:
        """Compute the held-out error and keep it with the model."""
        self.store.commit(MODEL_TABLES, replacements={"sale_error": M.rmse(self.scored_test())})
        return self.store.read("sale_error")


def fit_sale_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SaleModelRun(spark, tables_dir).scores


def score_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SaleModelRun(spark, tables_dir).scored_test()


def sale_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SaleModelRun(spark, tables_dir).record_error()


def top_sale_signals(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return M.top_signals(SaleModelRun(spark, tables_dir).scores, k)


def sale_propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every parcel at its county's newest snapshot with the fitted cell scores."""
    run = SaleModelRun(spark, tables_dir)
    features = H.parcel_features(roll_info(spark, tables_dir), columns=M.SALE_FEATURE_LISTS, keep=["is_newest"],
                                 calendar=roll_calendar(spark, tables_dir))
    return M.propensity(run.scores, features.filter("is_newest"))
