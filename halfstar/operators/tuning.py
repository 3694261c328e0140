"""Shrunken movie and user effects, and the choice of their penalty by cross-validation.

A penalty L divides a sum of residuals by its row count plus L, so effects
resting on few ratings stay near 0. All folds and penalties are fitted
together: one pass adds up movies, one users and one the errors, each holding a value per
fold and penalty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.hashing import half_stars, split_hash
from halfstar.operators.joins import lookup

FOLDS = 5


def fold_of(folds: int = FOLDS, seed: int = 1) -> Column:
    """A rating row's fold, from the hash of its values."""
    digest = split_hash("fold", seed, F.col("user_id"), F.col("movie_id"), half_stars(F.col("rating")), F.col("ts"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def shrunken_effects(rows: DataFrame, penalty: float, save) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean, ``movie_id, b_item`` and ``user_id, b_user``, fitted to ``rows`` with ``penalty``; both tables are written."""
    mu = rows.agg(F.avg("rating")).first()[0]
    off = F.col("rating") - F.lit(mu).cast("double")
    movies = save(rows.groupBy("movie_id").agg((F.sum(off) / (F.count("*") + penalty)).alias("b_item")), "shrunken_item_effects")
    users = save(lookup(rows, movies, "movie_id").groupBy("user_id").agg(
        (F.sum(off - F.col("b_item")) / (F.count("*") + penalty)).alias("b_user")), "shrunken_user_effects")
    return mu, movies, users


def cross_validate(rows: DataFrame, penalties: list[int], save, folds: int = FOLDS) -> list[float | None]:
    """The error of each penalty over all ``rows``, each predicted by the fit on the other folds.

    ``rows`` holds ``user_id``, ``movie_id``, a non-null ``rating`` and ``ts``. Rows whose
    movie or user the other folds lack are not scored; an error without scored rows is None.
    """
    rows = save(rows.withColumn("fold", fold_of(folds)).select("user_id", "movie_id", "rating", "fold"), "fold_rows")
    sums = {r["fold"]: (r["n"], r["total"]) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).collect()}
    n, total = (sum(s[i] for s in sums.values()) for i in range(2))
    mu = []
    for k in range(folds):
        without = n - sums.get(k, (0, 0))[0]
        mu.append((total - sums.get(k, (0, 0))[1]) / without if without else None)

    def outside(k: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fold") != k, value)), F.lit(0.0))

    def counts() -> list[Column]:
        return [F.count_if(F.col("fold") != k).alias(f"n{k}") for k in range(folds)]

    def shrunken(k: int, residuals: Column, penalty: int) -> Column:
        """``residuals`` over the count of fit ``k``; null where that fit has no row."""
        return F.when(F.col(f"n{k}") > 0, residuals / (F.col(f"n{k}") + penalty))

    def off(k: int) -> Column:
        return F.col(f"s{k}") - F.col(f"n{k}") * F.lit(mu[k]).cast("double")

    # A movie's counts and sums give its effect for every penalty, so only these few numbers are sent to the rows.
    movies = save(rows.groupBy("movie_id").agg(*counts(), *(outside(k, F.col("rating")).alias(f"s{k}") for k in range(folds))), "fold_item_sums")
    fits = [(k, i) for k in range(folds) for i in range(len(penalties))]
    by_user = lookup(rows.repartition("user_id"), movies.select("movie_id", *(F.col(c).alias(f"movie_{c}") for c in movies.columns[1:])), "movie_id")

    def b_item(k: int, i: int) -> Column:
        n = F.col(f"movie_n{k}")
        return F.when(n > 0, (F.col(f"movie_s{k}") - n * F.lit(mu[k]).cast("double")) / (n + penalties[i]))

    # Rows are dealt by user first: a total per fold and penalty is wide, and so each user has only one.
    users = by_user.groupBy("user_id").agg(
        *counts(), *(outside(k, F.col("rating")).alias(f"s{k}") for k in range(folds)),
        *(outside(k, b_item(k, i)).alias(f"b{k}_{i}") for k, i in fits))
    users = save(users.select("user_id", F.array(*(F.array(*(shrunken(k, off(k) - F.col(f"b{k}_{i}"), p) for i, p in enumerate(penalties)))
                                                   for k in range(folds))).alias("b_user")), "fold_user_effects")
    # The user table is too wide for a broadcast by its row count; Spark chooses by its size.
    scored = rows.join(users, "user_id", "left").select("movie_id", "rating", "fold", F.element_at("b_user", F.col("fold") + 1).alias("b_user"))

    def of_fold(values: list[Column]) -> Column:
        return F.element_at(F.array(*values), F.col("fold") + 1)

    scored = lookup(scored, movies, "movie_id").select(
        "rating", "b_user", of_fold([F.lit(m).cast("double") for m in mu]).alias("mu"),
        of_fold([off(k) for k in range(folds)]).alias("off"), of_fold([F.col(f"n{k}") for k in range(folds)]).alias("n")).where("n > 0")
    return list(scored.agg(*(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mu") - F.col("off") / (F.col("n") + p) - F.col("b_user")[i], 2))).alias(f"e{i}")
                             for i, p in enumerate(penalties))).first())


def tune_penalty(dev: DataFrame, validation: DataFrame, penalties: list[int], save) -> DataFrame:
    """One row per penalty: ``penalty``, ``cv_rmse``, ``chosen`` and, for the chosen one, ``validation_rmse``.

    The penalty of least ``cv_rmse`` is chosen, of equal ones the smallest; its effects are fitted on all of
    ``dev`` and written. If nothing can be scored, none is chosen.
    """
    errors = cross_validate(dev, penalties, save)
    best = min(((e, p) for e, p in zip(errors, penalties) if e is not None), default=(None, None))[1]
    score = None
    if best is not None:
        mu, movies, users = shrunken_effects(dev, best, save)
        rows = lookup(lookup(validation, movies, "movie_id"), users, "user_id")
        score = rows.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mu) - F.col("b_item") - F.col("b_user"), 2)))).first()[0]
    return dev.sparkSession.createDataFrame([(p, e, p == best, score if p == best else None) for p, e in zip(penalties, errors)],
                                            "penalty int, cv_rmse double, chosen boolean, validation_rmse double")
