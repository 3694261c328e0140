"""Factors, recommendations, similarity, features over time, backtest and tuning against brute-force versions."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from halfstar.operators import backtest, effects, factors, history, tuning
from halfstar.workspace import Workspace

RATING = "user_id long, movie_id long, rating double, ts long"


@pytest.fixture
def save(spark):
    return Workspace(spark).save


def some_ratings(seed, users=40, movies=15, n=400):
    """Random ratings, with repeated rows and re-rated pairs."""
    rng = random.Random(seed)
    rows = [(rng.randint(1, users), rng.randint(1, movies), rng.randint(1, 10) / 2, rng.randint(900_000_000, 1_250_000_000)) for _ in range(n)]
    return rows + rows[:10] + [(1, m, 3.0 + m % 3, 1_000_000_000 + m) for m in range(1, movies + 1)]


def close(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def same(rows, want):
    assert len(rows) == len(want)
    for got, expected in zip(rows, want):
        assert all(close(a, b) if isinstance(b, float) else a == b for a, b in zip(got, expected)), (got, expected)


def test_factors_learn_taste_that_effects_cannot(spark, save):
    # Two kinds of users and movies, made up for the test: each user likes one kind. Ids lie beyond 32 bits.
    rng = random.Random(4)
    big = 1 << 40
    rows = [(big + u, big + m, 4.5 if u % 2 == m % 2 else 1.5, 0) for u, m in itertools.product(range(60), range(30))]
    rng.shuffle(rows)
    train, test = (spark.createDataFrame(r, RATING) for r in (rows[:1400], rows[1400:] + [(1, big, 3.0, 0), (big, 1, 3.0, 0)]))
    model = factors.fit_factors(train, save)
    found = factors.predict_factors(test, model)
    assert effects.rmse(found).first()["rmse"] < 0.5
    assert found.where("prediction is null").count() == 2
    assert effects.rmse(effects.predict(test, effects.fit_baseline(train.selectExpr("*", "'' as genre")))).first()["rmse"] > 1.2


def test_no_better_movie_is_left_out(spark, save):
    rows = some_ratings(5)
    model = factors.fit_factors(spark.createDataFrame(rows[:-15], RATING), save)
    everything = spark.createDataFrame(list(itertools.product(range(1, 41), range(1, 16))), "user_id long, movie_id long")
    scores = {(r["user_id"], r["movie_id"]): r["prediction"] for r in factors.predict_factors(everything, model).collect()}
    rated = {(r[0], r[1]) for r in rows}
    rated_rows = spark.createDataFrame(rows, RATING)
    for at_once in (200_000, 4):
        best = defaultdict(list)
        for r in sorted(factors.recommend(model, rated_rows, 5, at_once).collect()):
            best[r["user_id"]].append((r["movie_id"], r["prediction"]))
        for user in range(1, 41):
            left = sorted(((-s, m) for (u, m), s in scores.items() if u == user and (u, m) not in rated and s is not None))[:5]
            same(best[user], [(m, -s) for s, m in left])
        assert best[1] == []


def test_factors_without_ratings(spark, save):
    none = spark.createDataFrame([], RATING)
    model = factors.fit_factors(none, save)
    assert factors.recommend(model, none).count() == 0
    assert factors.predict_factors(spark.createDataFrame([(1, 1, 3.0, 0)], RATING), model).first()["prediction"] is None


def test_history_features_equal_brute_force(spark):
    rng = random.Random(8)
    start = 1_230_768_000
    ratings = [(rng.randint(1, 5), rng.randint(1, 4), rng.randint(1, 10) / 2, start + rng.randint(-5, 5) * 86_400) for _ in range(60)]
    events = []
    for i in range(80):
        rated = start + rng.randint(0, 60) * 43_200
        events.append((i, rng.randint(1, 6), rng.randint(1, 5), rng.choice([None, 1.0, 3.5, 5.0]), rated, rated + rng.choice([-60, 0, 5, 90_000])))
    known = [(u, m, r, ts, None) for u, m, r, ts in ratings] + [(u, m, r, got, i) for i, u, m, r, _, got in events if r is not None]
    want = []
    for i, user, movie, rating, rated, _ in events:
        if rating is not None:
            row = [i]
            for side, key in ((0, user), (1, movie)):
                seen = [k[2] for k in known if k[side] == key and k[3] < rated and k[4] != i]
                row += [len(seen), sum(seen) / len(seen) if seen else None]
            want.append(tuple(row))
    table = spark.createDataFrame(events + events[:9], "event_id long, user_id long, movie_id long, rating double, a long, b long") \
        .selectExpr("event_id", "user_id", "movie_id", "rating", "timestamp_seconds(a) as rated_at", "timestamp_seconds(b) as received_at")
    found = history.history_features(table, spark.createDataFrame(ratings, RATING))
    same(sorted(found.select("event_id", "user_n", "user_mean", "movie_n", "movie_mean").collect()), want)


def test_backtest_equals_one_fit_per_year(spark, save):
    rng = random.Random(9)
    rows = [(rng.randint(1, 30), rng.randint(1, 12), rng.randint(1, 10) / 2, rng.choice([1999, 2000, 2002, 2003]), rng.randint(1, 3)) for _ in range(300)]
    want = []
    for year in (1999, 2000, 2002, 2003):
        past = [r for r in rows if r[3] < year for _ in range(r[4])]
        now = [r for r in rows if r[3] == year for _ in range(r[4])]
        mu = sum(r[2] for r in past) / len(past) if past else None
        b_item, b_user = {}, {}
        for m in {r[1] for r in past}:
            b_item[m] = np.mean([r[2] - mu for r in past if r[1] == m])
        for u in {r[0] for r in past}:
            b_user[u] = np.mean([r[2] - mu - b_item[r[1]] for r in past if r[0] == u])
        scored = [r for r in now if r[0] in b_user and r[1] in b_item]
        errors = [math.sqrt(np.mean([(r[2] - p(r)) ** 2 for r in scored])) if scored else None
                  for p in (lambda r: mu + b_item[r[1]] + b_user[r[0]], lambda r: mu)]
        want.append((year, len(now), len(scored), *errors))
    table = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rating_year int, weight int")
    same(sorted(backtest.backtest_by_year(table, save).collect()), want)


def test_tuning_equals_a_fit_per_fold_and_penalty(spark, save):
    rows = some_ratings(10)
    table = spark.createDataFrame(rows, RATING)
    folds = [(r["user_id"], r["movie_id"], r["rating"], r["fold"]) for r in table.withColumn("fold", tuning.fold_of()).collect()]
    assert {f[3] for f in folds} == set(range(5))

    def predictor(train, penalty):
        mu = np.mean([r[2] for r in train])
        items, users = defaultdict(list), defaultdict(list)
        for r in train:
            items[r[1]].append(r[2] - mu)
        b_item = {m: sum(v) / (len(v) + penalty) for m, v in items.items()}
        for r in train:
            users[r[0]].append(r[2] - mu - b_item[r[1]])
        b_user = {u: sum(v) / (len(v) + penalty) for u, v in users.items()}
        return lambda r: mu + b_item[r[1]] + b_user[r[0]] if r[0] in b_user and r[1] in b_item else None

    def error(pairs):
        return math.sqrt(np.mean([(r[2] - p) ** 2 for r, p in pairs if p is not None]))
    want = []
    for penalty in (0, 2, 7):
        fits = [predictor([r for r in folds if r[3] != k], penalty) for k in range(5)]
        want.append(error([(r, fits[r[3]](r)) for r in folds]))
    fresh = some_ratings(11, users=45)
    best = (0, 2, 7)[int(np.argmin(want))]
    last = error([(r, predictor(folds, best)(r)) for r in fresh])
    found = tuning.tune_penalty(table, spark.createDataFrame(fresh, RATING), [0, 2, 7], save).collect()
    same(found, [(p, float(e), p == best, float(last) if p == best else None) for p, e in zip((0, 2, 7), want)])
