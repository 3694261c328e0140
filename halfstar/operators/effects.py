"""Additive baseline rating models: a global mean plus movie, user and genre effects.

Effects are fitted in one pass of sequential means, as the analysis this
library follows does: the movie effect is the mean of rating - mu, the user
effect the mean of what is left after the movie effect, and the genre effect
the mean of rating - mu alone (it deliberately ignores the other effects).
Predictions are never clipped, and a key without an effect gives a null
prediction, which the error skips and ``n_scored`` reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup, lookup_null_safe
from halfstar.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class BaselineModel:
    """The fitted constant and effect tables (``movie_id, b_item``, ``user_id, b_user``, ``genre, b_genre``)."""
    mu: float | None
    item_effects: DataFrame
    user_effects: DataFrame
    genre_effects: DataFrame


def global_mean(train: DataFrame) -> float | None:
    """Mean of the non-null training ratings."""
    return train.agg(F.avg("rating")).first()[0]


def _mu(mu: float | None) -> Column:
    return F.lit(mu).cast("double")


def item_effects(train: DataFrame, mu: float | None) -> DataFrame:
    return train.groupBy("movie_id").agg(F.avg(F.col("rating") - _mu(mu)).alias("b_item"))


def user_effects(train: DataFrame, mu: float | None, items: DataFrame) -> DataFrame:
    with_item = lookup(train.select("user_id", "movie_id", "rating"), items, "movie_id")
    residual = F.col("rating") - _mu(mu) - F.col("b_item")
    return with_item.groupBy("user_id").agg(F.avg(residual).alias("b_user"))


def genre_effects(train: DataFrame, mu: float | None) -> DataFrame:
    return train.groupBy("genre").agg(F.avg(F.col("rating") - _mu(mu)).alias("b_genre"))


def fit_baseline(train: DataFrame, save=None) -> BaselineModel:
    """Fit mu and the three effect tables on ``train``; ``save(df, name)`` writes each table."""
    keep = save or (lambda df, _name: df)
    mu = global_mean(train)
    items = keep(item_effects(train, mu), "item_effects")
    users = keep(user_effects(train, mu, items), "user_effects")
    genres = keep(genre_effects(train, mu), "genre_effects")
    return BaselineModel(mu, items, users, genres)


TERMS = {
    "mean": [],
    "item": ["b_item"],
    "item_user": ["b_item", "b_user"],
    "item_user_genre": ["b_item", "b_user", "b_genre"],
}


EFFECT_SUMMARY_SCHEMA = ("effect string, n bigint, mean double, min double, q1 double, median double, "
                         "q3 double, max double")


def effect_summary(model: BaselineModel) -> DataFrame:
    """One row per effect table (movie, user, genre): keys with an effect, mean, min, quartiles, max.

    These are the numbers behind the effect histograms. Each table is reduced
    by one aggregate and the exact quantile search; only the three summary
    rows come back to the driver.
    """
    rows = []
    for name, table, column in (("movie", model.item_effects, "b_item"), ("user", model.user_effects, "b_user"),
                                ("genre", model.genre_effects, "b_genre")):
        stats = table.agg(F.count(column), F.avg(column), F.min(column), F.max(column)).first()
        q = exact_quantiles(table, [column], [0.25, 0.5, 0.75])[column]
        rows.append((name, stats[0], stats[1], stats[2], q[0.25], q[0.5], q[0.75], stats[3]))
    spark = model.item_effects.sparkSession
    return spark.createDataFrame(rows, EFFECT_SUMMARY_SCHEMA)


def with_effects(rows: DataFrame, model: BaselineModel, genre: bool = True) -> DataFrame:
    """Attach b_item, b_user and (optionally) b_genre by lookup; unseen keys give null."""
    out = lookup(rows, model.item_effects, "movie_id")
    out = lookup(out, model.user_effects, "user_id")
    if genre:
        out = lookup_null_safe(out, model.genre_effects, "genre")
    return out


def prediction(model: BaselineModel, terms: list[str]) -> Column:
    total = _mu(model.mu)
    for t in terms:
        total = total + F.col(t)
    return total


def predict(rows: DataFrame, model: BaselineModel, kind: str = "item_user") -> DataFrame:
    """``rows`` plus ``prediction`` from the model named by ``kind`` (see ``TERMS``)."""
    terms = TERMS[kind]
    attached = with_effects(rows, model, genre="b_genre" in terms)
    return attached.withColumn("prediction", prediction(model, terms)) \
                   .drop(*[c for c in ("b_item", "b_user", "b_genre") if c in attached.columns])


def squared_error(rating: Column, pred: Column) -> Column:
    return F.pow(rating - pred, 2)


def rmse_columns(rating: Column, pred: Column, name: str = "") -> list[Column]:
    """Aggregates ``rmse`` (null when nothing is scored) and ``n_scored``."""
    se = squared_error(rating, pred)
    return [F.sqrt(F.avg(se)).alias(f"{name}rmse"), F.count(se).alias(f"{name}n_scored")]


def rmse(rows: DataFrame, pred: str = "prediction") -> DataFrame:
    """One row: ``rmse`` over rows with rating and prediction both non-null, and ``n_scored``."""
    return rows.agg(*rmse_columns(F.col("rating"), F.col(pred)))


LEADERBOARD_METHODS = [("Average", "mean"), ("Movie mu", "item"), ("User mu", "item_user"),
                       ("Genre mu", "item_user_genre")]


def leaderboard(test: DataFrame, validation: DataFrame, model: BaselineModel) -> DataFrame:
    """Five rows ``method, rmse, n_scored``: four models on test, then movie + user on validation.

    All four test errors come from one aggregate over test rows with every
    effect attached.
    """
    attached = with_effects(test, model, genre=True)
    aggs = []
    for i, (_method, kind) in enumerate(LEADERBOARD_METHODS):
        aggs += rmse_columns(F.col("rating"), prediction(model, TERMS[kind]), f"m{i}_")
    scores = attached.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(method).alias("method"), F.col(f"m{i}_rmse").alias("rmse"),
                              F.col(f"m{i}_n_scored").alias("n_scored"))
                     for i, (method, _kind) in enumerate(LEADERBOARD_METHODS)])
    test_rows = scores.select(F.inline(rows))
    valid = rmse(predict(validation, model, "item_user")).select(
        F.lit("Validation").alias("method"), "rmse", "n_scored")
    return test_rows.unionByName(valid)
