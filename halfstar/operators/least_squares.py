"""Movie and user effects fitted jointly by least squares.

The one-pass sequential means approximate the least-squares fit of
rating - mu = b_item + b_user. This operator solves it: conjugate gradients
on the normal equations A'A b = A'y, where A maps effects to rows. One
product A'A p is one pass over the training rows: each row adds
p_item + p_user to its movie and to its user (a map-side combined aggregate
over both key kinds at once). The vectors live in a small table keyed by
(kind, key), written each iteration to cut lineage; a Jacobi preconditioner
(each key's row count) keeps the iteration count low. The system is singular
(a constant can move between movie and user effects); started from zero, CG
reaches the minimum-norm solution, and the fitted values are unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import BROADCAST_MAX_ROWS, lookup

TOLERANCE = 1e-10
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LeastSquaresFit:
    item_effects: DataFrame
    user_effects: DataFrame
    iterations: int


def _totals(rows: DataFrame, **values: str) -> DataFrame:
    """Sums of columns per movie (kind 0) and per user (kind 1), in one pass; ``values`` names each sum's column."""
    both = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key"), *[F.col(c).alias(c) for c in values.values()])
                     for kind, key in enumerate(("movie_id", "user_id"))])
    return rows.select(F.inline(both)).groupBy("kind", "key").agg(*[F.sum(c).alias(name) for name, c in values.items()])


def _split(vec: DataFrame, column: str):
    item = vec.where(F.col("kind") == 0).select(F.col("key").alias("movie_id"), F.col(column).alias("_i"))
    user = vec.where(F.col("kind") == 1).select(F.col("key").alias("user_id"), F.col(column).alias("_u"))
    return item, user


def fit_least_squares(train: DataFrame, mu: float, save, tolerance: float = TOLERANCE,
                      max_iterations: int = MAX_ITERATIONS) -> LeastSquaresFit:
    """Minimize the sum over train rows with a rating of (rating - mu - b_item - b_user)^2.

    Conjugate gradients with a Jacobi preconditioner (each key's row count).
    Per iteration: one pass over the rows for A'A p, then small-table steps.
    ``save(df, name)`` writes a table and returns it read back. Raises
    RuntimeError when ``max_iterations`` do not reach ``tolerance``.
    """
    # All rows of a user and movie ask for the same sum of effects, so one row with their number stands for them.
    rows = save(train.where(F.col("rating").isNotNull()).groupBy("movie_id", "user_id").agg(
        F.sum(F.col("rating") - F.lit(mu)).alias("y"), F.count("*").cast("double").alias("n")), "ls_rows")
    # g = A'y - A'A x with x = 0; z = g / diag(A'A); p = z.
    g0 = _totals(rows, g="y", d="n")
    vec = save(g0.select("kind", "key", "d", F.lit(0.0).alias("x"), "g",
                         (F.col("g") / F.col("d")).alias("p")), "ls_v0")
    n_items = vec.where(F.col("kind") == 0).count()
    n_users = vec.where(F.col("kind") == 1).count()
    item_side = (lambda df: F.broadcast(df)) if n_items <= BROADCAST_MAX_ROWS else (lambda df: df)
    user_side = (lambda df: F.broadcast(df)) if n_users <= BROADCAST_MAX_ROWS else (lambda df: df)
    stats = vec.agg(F.sum(F.col("g") * F.col("g") / F.col("d")), F.sum(F.col("g") * F.col("g"))).first()
    gamma, norm0 = stats[0] or 0.0, stats[1] or 0.0
    norm = norm0
    it = 0
    while norm > tolerance * tolerance * norm0 and it < max_iterations and norm0 > 0:
        it += 1
        item, user = _split(vec, "p")
        applied = rows.join(item_side(item), "movie_id", "left").join(user_side(user), "user_id", "left") \
                      .withColumn("q", F.col("n") * (F.col("_i") + F.col("_u")))
        ap = save(_totals(applied, ap="q"), f"ls_ap{it}")
        joined = vec.join(ap, ["kind", "key"], "left").withColumn("ap", F.coalesce("ap", F.lit(0.0)))
        pap = joined.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        if not pap:
            break
        alpha = gamma / pap
        step = save(joined.select("kind", "key", "d", (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                                  (F.col("g") - F.lit(alpha) * F.col("ap")).alias("g"), "p"), f"ls_step{it}")
        stats = step.agg(F.sum(F.col("g") * F.col("g") / F.col("d")), F.sum(F.col("g") * F.col("g"))).first()
        new_gamma, norm = stats[0], stats[1]
        beta = new_gamma / gamma
        vec = step.select("kind", "key", "d", "x", "g",
                          (F.col("g") / F.col("d") + F.lit(beta) * F.col("p")).alias("p"))
        gamma = new_gamma
    if norm > tolerance * tolerance * norm0:
        raise RuntimeError(f"the least-squares fit has not converged after {it} iterations")
    item, user = _split(vec, "x")
    items = save(item.withColumnRenamed("_i", "b_item"), "ls_item_effects")
    users = save(user.withColumnRenamed("_u", "b_user"), "ls_user_effects")
    return LeastSquaresFit(items, users, it)


def least_squares_scores(train: DataFrame, test: DataFrame, mu: float, fit: LeastSquaresFit) -> DataFrame:
    """One row: ``train_rmse``, ``test_rmse`` and ``iterations``."""
    def score(rows: DataFrame) -> DataFrame:
        pred = F.lit(mu) + F.col("b_item") + F.col("b_user")
        joined = lookup(lookup(rows.select("movie_id", "user_id", "rating"), fit.item_effects, "movie_id"),
                        fit.user_effects, "user_id")
        return joined.agg(F.sqrt(F.avg(F.pow(F.col("rating") - pred, 2)))).first()[0]

    spark = train.sparkSession
    return spark.createDataFrame([(score(train), score(test), fit.iterations)],
                                 "train_rmse double, test_rmse double, iterations int")
