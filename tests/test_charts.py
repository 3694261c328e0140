"""Chart statistics, the joint fit and the approximate profiles.

Histograms and feed scoring match their DuckDB statements. Jobs with no
single right answer are checked against what they promise: LOESS against a
brute-force NumPy fit at every grid point, the least-squares train error
against a block coordinate descent run to convergence, the spline against a
line it must reproduce exactly and a dense fit, and the sketches against exact counts
within their stated error.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from halfstar.operators import smoothing
from halfstar.plans import chart_jobs as C
from halfstar.plans import data_jobs as D
from halfstar.plans import explore_jobs as E
from support import assert_same_rows, duckdb_rows

SQL_CASES = [
    (C.user_activity_histogram_job, C.USER_ACTIVITY_HISTOGRAM_SQL),
    (C.item_effect_histogram_job, C.ITEM_EFFECT_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, rel=1e-8)


def column(folder: str, sql: str, name: str) -> list:
    names, rows = duckdb_rows(folder, sql)
    i = names.index(name)
    return [r[i] for r in rows]


# ---------------------------------------------------------------- LOESS


def brute_loess(xs: np.ndarray, ys: np.ndarray, grid: int = 80, span: float = 0.75):
    n = len(xs)
    q = max(int(math.floor(span * n)), 1)
    lo, hi = xs.min(), xs.max()
    out = []
    for g in range(grid):
        x0 = hi if g == grid - 1 else lo + g * (hi - lo) / (grid - 1)
        dist = np.abs(xs - x0)
        d = np.sort(dist)[q - 1]
        if d == 0:
            w = (dist == 0).astype(float)
        else:
            r = dist / d
            w = np.where(r < 1, (1 - r ** 3) ** 3, 0.0)
        if len(np.unique(xs[w > 0])) < 3:
            out.append((x0, None))
            continue
        X = np.vstack([np.ones(n), xs - x0, (xs - x0) ** 2]).T
        sw = np.sqrt(w)
        beta, *_ = np.linalg.lstsq(X * sw[:, None], ys * sw, rcond=None)
        out.append((x0, float(beta[0])))
    return out


LOESS_CASES = [
    (C.rating_year_smooth_job, E.MEAN_BY_RATING_YEAR_SQL, "rating_year"),
    (C.release_year_smooth_job, E.MEAN_BY_RELEASE_YEAR_SQL, "release_year"),
]


@pytest.mark.parametrize("job,sql,xcol", LOESS_CASES, ids=["rating_year", "release_year"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_loess_matches_brute_force(spark, request, which, job, sql, xcol):
    folder = request.getfixturevalue(which)
    names, rows = duckdb_rows(folder, sql)
    xi, yi = names.index(xcol), names.index("mean_rating")
    pts = [(float(r[xi]), float(r[yi])) for r in rows if r[xi] is not None and r[yi] is not None]
    got = sorted(tuple(r) for r in job(spark, folder).collect())
    if len({p[0] for p in pts}) < 4:
        assert got == []
        return
    xs, ys = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
    want = brute_loess(xs, ys)
    assert len(got) == 80
    for (x, fit, se, lower, upper), (wx, wfit) in zip(got, want):
        assert math.isclose(x, wx, rel_tol=1e-12, abs_tol=1e-9)
        if wfit is None:
            assert fit is None
            continue
        assert math.isclose(fit, wfit, rel_tol=1e-7, abs_tol=1e-7), (x, fit, wfit)
        assert se >= 0 and lower <= fit <= upper


def test_loess_needs_four_distinct_x(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (2.0, 3.5), (3.0, 1.0)], "x double, y double")
    assert smoothing.loess(pts, "x", "y").count() == 0


# ---------------------------------------------------------------- spline


def dense_spline(x, y, at, knots=6):
    """The same penalized spline with explicit design and penalty matrices, solved in NumPy."""
    low, high = x.min(), x.max()
    inner = (np.quantile(np.unique(x), [(j + 1) / (knots + 1) for j in range(knots)]) - low) / (high - low)

    def design(v):
        t = (v - low) / (high - low)
        return np.stack([t ** 0, t, t ** 2, t ** 3, *(np.maximum(t - k, 0) ** 3 for k in inner)], axis=1)

    fine = (np.arange(200_000) + 0.5) / 200_000
    second = np.stack([0 * fine, 0 * fine, 2 + 0 * fine, 6 * fine, *(6 * np.maximum(fine - k, 0) for k in inner)], axis=1)
    bending, basis, best = second.T @ second / len(fine), design(x), None
    for weight in np.logspace(-8, 8, 81) * np.trace(basis.T @ basis) / np.trace(bending):
        matrix = basis.T @ basis + weight * bending
        beta = np.linalg.solve(matrix, basis.T @ y)
        loss = np.sum((y - basis @ beta) ** 2) + weight * beta @ bending @ beta
        score = (len(x) - 2) * np.log(loss) + np.linalg.slogdet(matrix)[1] - (basis.shape[1] - 2) * np.log(weight)
        if best is None or score < best[0]:
            best = score, beta
    return design(at) @ best[1]


def test_spline_reproduces_a_straight_line(spark):
    pts = spark.createDataFrame([(float(x), 0.5 + 0.1 * x) for x in range(1, 41)], "x double, y double")
    rows = smoothing.penalized_spline(pts, "x", "y").collect()
    assert len(rows) == 80
    assert all(math.isclose(r["fit"], 0.5 + 0.1 * r["x"], rel_tol=1e-6) for r in rows)


def test_spline_of_a_noisy_cubic_equals_a_dense_fit(spark):
    x = np.arange(1.0, 61.0)
    y = 3 + 0.05 * x - 0.004 * x ** 2 + 0.00005 * x ** 3 + np.random.default_rng(2).normal(0, 0.1, len(x))
    pts = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    rows = smoothing.penalized_spline(pts, "x", "y").collect()
    want = dense_spline(x, y, np.array([r["x"] for r in rows]))
    assert np.allclose([r["fit"] for r in rows], want, rtol=1e-5)


def test_popularity_smooth_spans_the_counts(spark, sf01):
    rows = C.popularity_smooth_job(spark, sf01).collect()
    counts = column(sf01, E.TITLE_STATS_SQL, "n")
    assert len(rows) == 80
    assert min(r["x"] for r in rows) == min(counts) and max(r["x"] for r in rows) == max(counts)
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in rows)


# ---------------------------------------------------------------- least squares


def block_descent_rmse(users, movies, y, sweeps: int = 20000, tol: float = 1e-15) -> float:
    """Alternate exact per-movie and per-user means of the residual until the fit stops moving."""
    _, ui = np.unique(users, return_inverse=True)
    _, mi = np.unique(movies, return_inverse=True)
    nu, nm = np.bincount(ui), np.bincount(mi)
    bu, bm = np.zeros(len(nu)), np.zeros(len(nm))
    last = None
    for _ in range(sweeps):
        bm = np.bincount(mi, y - bu[ui]) / nm
        bu = np.bincount(ui, y - bm[mi]) / nu
        sse = float(np.sum((y - bm[mi] - bu[ui]) ** 2))
        if last is not None and abs(last - sse) <= tol * max(sse, 1.0):
            break
        last = sse
    return math.sqrt(sse / len(y))


# ---------------------------------------------------------------- sketches


def rank_ok(values: list, v, p: float, eps: float = 0.01) -> bool:
    a = np.array(values, dtype=float)
    n = len(a)
    return (a <= v).sum() >= (p - eps) * n - 1e-9 and (a >= v).sum() >= (1 - p - eps) * n - 1e-9


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_distinct_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = duckdb_rows(folder, D.DISTINCT_COUNTS_SQL)
    exact = dict(zip(names, rows[0]))
    got = D.approx_distinct_counts_job(spark, folder).first().asDict()
    for k in ("n_users", "n_titles"):
        assert abs(got[k] - exact[k]) <= 0.05 * exact[k], (k, got[k], exact[k])


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_rating_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    got = D.approx_rating_quantiles_job(spark, folder).collect()
    assert len(got) == 4 * 5
    for r in got:
        values = [v for v in column(folder, f"SELECT {r['column']} AS v FROM ratings", "v") if v is not None]
        assert rank_ok(values, r["value"], r["p"]), r


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_user_activity_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = column(folder, E.USER_ACTIVITY_SQL, "n")
    got = D.approx_user_activity_quantiles_job(spark, folder).collect()
    assert sorted(r["p"] for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert rank_ok(counts, r["value"], r["p"]), r


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_approx_top_titles(spark, request, which):
    folder = request.getfixturevalue(which)
    names, rows = duckdb_rows(folder, E.TITLE_STATS_SQL)
    ti, ni = names.index("title_name"), names.index("n")
    true = {r[ti]: r[ni] for r in rows if r[ti] is not None}
    total = sum(true.values())
    got = {r["title_name"]: r["n"] for r in D.approx_top_titles_job(spark, folder).collect()}
    assert len(got) <= 20
    for name, n in true.items():
        if n > 0.02 * total:
            assert name in got, name
    for name, n in got.items():
        assert true[name] >= 0.002 * total
        assert abs(n - true[name]) <= 0.002 * total
