"""Sale-signal model: features, a repeatable split, ALS scores and evaluation.

The recommender treats "did the parcel record a new document" as the user
(0 or 1) and a packed combination of owner, state and city changes as the
item (0..7); the rating is whether the next snapshot shows a sale. With two
users and eight items the factorisation learns one score per flag
combination, and parcels inherit the score of their cell. Training reads
every train row; ALS distributes the normal equations itself.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.operators.broadcast import bounded_broadcast
from parcelflow.operators.rolls import KEY

SALE_FLAGS = ["owner_name_change", "ma_street_address_change", "ma_city_change", "ma_state_change",
              "ma_different_city", "ma_different_addr", "last_doc_date_change"]
LABEL = "future_sale"
# History lists the sale features need.
SALE_FEATURE_LISTS = ["owner_name", "ma_street_address", "ma_city", "ma_state", "last_doc_date",
                      "address_city", "address_street_num", "address_street_name"]

# Model settings: factorisation rank, iterations, regularisation and seed.
ALS_RANK = 10
ALS_ITERATIONS = 20
ALS_REGULARIZATION = 0.01
ALS_SEED = 0
SPLIT_BUCKETS = 10_000


def as_int(c: str) -> Column:
    return F.coalesce(F.col(c).cast("int"), F.lit(0))


def sale_features(features: DataFrame, date: str) -> DataFrame:
    """One snapshot's seven change flags and the sale label as 0/1 integers (NULL as 0)."""
    rows = features.filter(F.col("source_info_date") == date)
    return rows.select(*KEY, *[as_int(c).alias(c) for c in SALE_FLAGS], as_int(LABEL).alias(LABEL))


def split_bucket(seed: int) -> Column:
    """First 8 hex digits of md5("seed|county|parcel_id") as an unsigned integer, mod the bucket count."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("county"), F.col("parcel_id")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % SPLIT_BUCKETS).cast("int")


def _split_columns(fraction: float, seed: int) -> list[Column]:
    bucket = split_bucket(seed)
    return [bucket.alias("bucket"), (bucket < F.lit(fraction * SPLIT_BUCKETS)).alias("is_train")]


def train_test_split(rows: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """(county, parcel_id, bucket, is_train): a split that depends only on the key."""
    return rows.select(*KEY, *_split_columns(fraction, seed))


def user_item(flags_are_ints: bool = True) -> tuple[Column, Column]:
    """(user, item): document change, and owner + 2 * state + 4 * city change."""
    def v(c):
        return F.col(c) if flags_are_ints else as_int(c)
    user = v("last_doc_date_change").cast("int")
    item = (v("owner_name_change") + 2 * v("ma_state_change") + 4 * v("ma_city_change")).cast("int")
    return user, item


def with_split(features: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    user, item = user_item()
    return features.select("*", user.alias("user"), item.alias("item"), *_split_columns(fraction, seed))


def fit_sale_model(train: DataFrame) -> ALSModel:
    """ALS over each cell's mean future_sale, at most 2 x 8 ratings; seeded so reruns repeat."""
    als = ALS(rank=ALS_RANK, maxIter=ALS_ITERATIONS, regParam=ALS_REGULARIZATION, userCol="user",
              itemCol="item", ratingCol=LABEL, seed=ALS_SEED, coldStartStrategy="drop", nonnegative=False)
    return als.fit(train.groupBy("user", "item").agg(F.avg(LABEL).cast("float").alias(LABEL)))


def cell_scores(model: ALSModel, train: DataFrame) -> DataFrame:
    """(user, item, score, train_rows) for every cell present in training."""
    cells = train.groupBy("user", "item").agg(F.count(F.lit(1)).alias("train_rows"))
    scored = model.transform(cells)
    return scored.select("user", "item", F.col("prediction").cast("double").alias("score"), "train_rows")


def score_rows(scores: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose cell was seen in training, with that cell's score as `prediction`.

    The score table has at most 2 x 8 rows, so it is broadcast.
    """
    s = bounded_broadcast(scores.select("user", "item", F.col("score").alias("prediction")))
    return rows.join(s, ["user", "item"], "inner")


def rmse(predictions: DataFrame) -> DataFrame:
    """(n, rmse) of prediction against future_sale."""
    err = F.col("prediction") - F.col(LABEL)
    return predictions.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def top_signals(scores: DataFrame, k: int = 10) -> DataFrame:
    """Each user's items by score, best first (ties by item), ranked 1..k.

    A user has at most eight items, so the per-user window is tiny.
    """
    w = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    ranked = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("user", F.col("rank").cast("int").alias("rank"), "item", "score")


def propensity(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Each parcel's cell score; NULL when its cell was not seen in training."""
    user, item = user_item(flags_are_ints=False)
    rows = features.select(*KEY, user.alias("user"), item.alias("item"))
    s = bounded_broadcast(scores.select("user", "item", "score"))
    return rows.join(s, ["user", "item"], "left").select(*KEY, "user", "item", "score")
