"""Low-rank taste factors: what the movie and user effects leave over, explained by a few shared traits.

A rating is predicted as the mean, the movie's and the user's effect, and the
product of two short vectors, one per user and one per movie. The vectors are
fitted to the effects' residuals by alternating least squares, whose penalty
grows with a user's or movie's number of ratings, so sparse rows stay near the
effects model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators import effects
from halfstar.operators.joins import lookup

RANK = 8
PENALTY = 0.1
ITERATIONS = 6
BLOCK_ROWS = 4_000_000
NUMBERING_BUCKETS = 1024
# Rows of a factor table that may be broadcast; each is about 100 bytes.
BROADCAST_FACTORS = 500_000
# Movies whose factors the driver and a worker hold at once.
MOVIES_AT_ONCE = 200_000
SCORES_AT_ONCE = 4_000_000


@dataclass(frozen=True)
class FactorModel:
    """``users``: ``user_id, b_user, user_factors``; ``movies``: ``movie_id, b_item, movie_factors``."""
    mu: float | None
    users: DataFrame
    movies: DataFrame


def numbered(keys: DataFrame, key: str, number: str) -> DataFrame:
    """Distinct non-null ``keys`` with a dense ``number`` from 0, whatever the range of the keys."""
    dealt = keys.select(key, F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS)).alias("_bucket"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("_bucket").agg(F.count("*").alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return dealt.join(F.broadcast(firsts), "_bucket").select(key, (F.col("_first") + within).cast("int").alias(number))


def als_blocks(rows: int) -> int:
    """Blocks of users and of movies for ``rows`` ratings, so that a task reads at most about ``BLOCK_ROWS`` of them."""
    return max(10, -(-rows // BLOCK_ROWS))


def fit_factors(ratings: DataFrame, save, rank: int = RANK, penalty: float = PENALTY,
                iterations: int = ITERATIONS, seed: int = 1) -> FactorModel:
    """Fit effects and factors to ``ratings`` (``user_id``, ``movie_id`` and a non-null ``rating``).

    ``save(df, name)`` writes a table and returns it read back; the user and
    movie tables are written. Repeated rows count each. Without rows both
    tables are empty.
    """
    mu = effects.global_mean(ratings)
    items = save(effects.item_effects(ratings, mu), "factor_item_effects")
    users = save(effects.user_effects(ratings, mu, items), "factor_user_effects")
    items = save(numbered(items, "movie_id", "item").join(items, "movie_id"), "factor_items")
    users = save(numbered(users, "user_id", "user").join(users, "user_id"), "factor_users")
    rows = lookup(lookup(ratings.select("user_id", "movie_id", "rating"), items, "movie_id"), users, "user_id")
    rows = save(rows.select("user", "item", (F.col("rating") - F.lit(mu).cast("double") - F.col("b_item") - F.col("b_user"))
                            .cast("float").alias("residual")), "factor_residuals")
    if mu is None:
        none = F.array().cast("array<float>")
        return FactorModel(mu, users.withColumn("user_factors", none), items.withColumn("movie_factors", none))
    blocks = als_blocks(rows.count())
    fitted = ALS(rank=rank, maxIter=iterations, regParam=penalty, userCol="user", itemCol="item", ratingCol="residual",
                 seed=seed, checkpointInterval=3, numUserBlocks=blocks, numItemBlocks=blocks).fit(rows)
    users = users.join(fitted.userFactors.select(F.col("id").alias("user"), F.col("features").alias("user_factors")), "user")
    items = items.join(fitted.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("movie_factors")), "item")
    return FactorModel(mu, save(users.drop("user"), "user_factors"), save(items.drop("item"), "movie_factors"))


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def predict_factors(rows: DataFrame, model: FactorModel) -> DataFrame:
    """``rows`` plus ``prediction``, null where the user or the movie was not fitted."""
    joined = lookup(lookup(rows, model.movies, "movie_id", max_rows=BROADCAST_FACTORS), model.users, "user_id", max_rows=BROADCAST_FACTORS)
    total = F.lit(model.mu).cast("double") + F.col("b_item") + F.col("b_user") + _product(F.col("user_factors"), F.col("movie_factors"))
    return joined.select(*rows.columns, total.alias("prediction"))


def _best_movies(shared, mu: float, k: int):
    """The ``k`` best unseen movies of each user among the shared ones, which are in order of their id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, effect, factors = shared.value
        step = max(1, SCORES_AT_ONCE // max(len(ids), 1))
        for whole in batches:
            for low in range(0, len(whole), step):
                batch = whole.slice(low, step)
                users = np.array(batch.column("user_factors").to_pylist(), dtype=float)
                scores = mu + effect + batch.column("b_user").to_numpy()[:, None] + users @ factors.T
                found: list[tuple] = []
                for user_id, seen, row in zip(batch.column("user_id").to_pylist(), batch.column("seen"), scores):
                    if seen.is_valid:
                        seen = seen.values.to_numpy(zero_copy_only=False)
                        at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                        row[at[ids[at] == seen]] = -np.inf
                    limit = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero((row >= limit) & (row > -np.inf))
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    found += [(user_id, int(ids[i]), float(row[i])) for i in best]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                                 names=["user_id", "movie_id", "prediction"])
    return run


def recommend(model: FactorModel, rated: DataFrame, k: int = 10, movies_at_once: int = MOVIES_AT_ONCE) -> DataFrame:
    """Each fitted user's ``k`` fitted movies of highest prediction among those they have no row of in ``rated``.

    Returns ``user_id``, ``rank`` from 1, ``movie_id`` and ``prediction``; equal
    predictions go by ``movie_id``. Every movie is scored for every user, as
    products of user and movie blocks. Movies are taken ``movies_at_once`` at a
    time, so a catalog of any size passes through the same bounded memory.
    """
    spark = model.users.sparkSession
    # Dealt by user first, so that no task gathers the movies of all users in a large file part.
    seen = rated.select("user_id", "movie_id").repartition("user_id").groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    users = model.users.join(seen, "user_id", "left").select("user_id", "b_user", "user_factors", "seen")
    slices = max(1, -(-model.movies.count() // movies_at_once))
    parts = []
    for n in range(slices):
        part = model.movies.where(F.pmod(F.xxhash64("movie_id"), F.lit(slices)) == n).orderBy("movie_id").toArrow()
        if len(part):
            block = (part["movie_id"].to_numpy(), part["b_item"].to_numpy(), np.array(part["movie_factors"].to_pylist(), dtype=float))
            parts.append(users.mapInArrow(_best_movies(spark.sparkContext.broadcast(block), model.mu, k),
                                          "user_id long, movie_id long, prediction double"))
    if not parts:
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, prediction double")
    best = parts[0]
    for more in parts[1:]:
        best = best.union(more)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("user_id", "rank", "movie_id", "prediction")
