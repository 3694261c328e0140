"""Smoothed trends of small aggregated tables: LOESS and a penalized regression spline.

Both smooth an aggregate (one point per year, or per title name), never
rating rows. LOESS evaluates an 80-point grid: every point is repeated once
per grid position by a generator, ranked by distance within its grid
position to find the span, and reduced to weighted moments per grid
position; the local quadratic is then solved in column expressions. The
spline reduces the points to the cross-products of a 10-column basis in one
aggregate, and only the 10 x 10 algebra runs on the driver.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.quantiles import exact_quantiles

SMOOTH_SCHEMA = "x double, fit double, se double, lower double, upper double"
GRID = 80


def t_quantile(p: float, df: float) -> float:
    """Student-t quantile by a Cornish-Fisher expansion of the normal quantile."""
    z = NormalDist().inv_cdf(p)
    if df <= 0 or math.isinf(df):
        return z
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    return z + g1 / df + g2 / df ** 2 + g3 / df ** 3


def loess(points: DataFrame, x: str, y: str, span: float = 0.75, grid: int = GRID,
          level: float = 0.95) -> DataFrame:
    """Local quadratic fit with tricube weights over the nearest floor(span * n) points.

    Returns ``x, fit, se, lower, upper`` at ``grid`` evenly spaced x from min
    to max, or no rows with fewer than four distinct x. ``se`` treats the
    local fit as weighted least squares with the local weighted residual
    variance; the band uses a t quantile with n - 3 degrees of freedom.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")) \
                .where(F.col("px").isNotNull() & F.col("py").isNotNull())
    s = pts.agg(F.count(F.lit(1)).alias("n"), F.min("px").alias("lo"), F.max("px").alias("hi"),
                F.count_distinct("px").alias("nd")).first()
    if s["nd"] is None or s["nd"] < 4:
        return spark.createDataFrame([], SMOOTH_SCHEMA)
    n, lo, hi = s["n"], s["lo"], s["hi"]
    q = max(int(math.floor(span * n)), 1)
    step = (hi - lo) / (grid - 1)
    x0 = F.when(F.col("g") == grid - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("g") * F.lit(step))
    expanded = pts.select("px", "py", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("g")) \
                  .withColumn("x0", x0).withColumn("dist", F.abs(F.col("px") - F.col("x0")))
    nearest = Window.partitionBy("g").orderBy("dist")
    ranked = expanded.withColumn("rank", F.row_number().over(nearest))
    span_d = ranked.where(F.col("rank") == q).select("g", F.col("dist").alias("d"))
    frame = ranked.join(span_d, "g")
    ratio = F.col("dist") / F.col("d")
    w = F.when(F.col("d") == 0, F.when(F.col("dist") == 0, 1.0).otherwise(0.0)) \
         .otherwise(F.when(ratio < 1, F.pow(1 - F.pow(ratio, 3), 3)).otherwise(0.0))
    u = F.when(F.col("d") > 0, (F.col("px") - F.col("x0")) / F.col("d")).otherwise(F.col("px") - F.col("x0"))
    frame = frame.withColumns({"w": w, "u": u})
    aggs = [F.first("x0").alias("x0"),
            F.count_distinct(F.when(F.col("w") > 0, F.col("px"))).alias("npos"),
            F.sum(F.col("w") * F.col("py") * F.col("py")).alias("yy")]
    for k in range(5):
        aggs.append(F.sum(F.col("w") * F.pow(F.col("u"), k)).alias(f"s{k}"))
        aggs.append(F.sum(F.col("w") * F.col("w") * F.pow(F.col("u"), k)).alias(f"q{k}"))
    for k in range(3):
        aggs.append(F.sum(F.col("w") * F.pow(F.col("u"), k) * F.col("py")).alias(f"t{k}"))
    m = frame.groupBy("g").agg(*aggs)
    S = [F.col(f"s{k}") for k in range(5)]
    Q = [F.col(f"q{k}") for k in range(5)]
    T = [F.col(f"t{k}") for k in range(3)]
    det = S[0] * (S[2] * S[4] - S[3] * S[3]) - S[1] * (S[1] * S[4] - S[2] * S[3]) + S[2] * (S[1] * S[3] - S[2] * S[2])
    i00 = (S[2] * S[4] - S[3] * S[3]) / det
    i01 = (S[2] * S[3] - S[1] * S[4]) / det
    i02 = (S[1] * S[3] - S[2] * S[2]) / det
    i11 = (S[0] * S[4] - S[2] * S[2]) / det
    i12 = (S[1] * S[2] - S[0] * S[3]) / det
    i22 = (S[0] * S[2] - S[1] * S[1]) / det
    b0 = i00 * T[0] + i01 * T[1] + i02 * T[2]
    b1 = i01 * T[0] + i11 * T[1] + i12 * T[2]
    b2 = i02 * T[0] + i12 * T[1] + i22 * T[2]
    r = [i00, i01, i02]
    var_factor = sum((r[j] * r[k] * Q[j + k] for j in range(3) for k in range(3)), F.lit(0.0))
    rss = F.col("yy") - (b0 * T[0] + b1 * T[1] + b2 * T[2])
    sigma2 = F.greatest(rss, F.lit(0.0)) / S[0] * F.col("npos") / F.greatest(F.col("npos") - 3, F.lit(1))
    t = t_quantile(0.5 + level / 2, n - 3)
    ok = (F.col("npos") >= 3) & (det != 0)
    solved = m.select(
        F.col("x0").alias("x"),
        F.when(ok, b0).alias("fit"),
        F.when(ok, F.sqrt(sigma2 * var_factor)).alias("se"))
    return solved.select("x", "fit", "se", (F.col("fit") - t * F.col("se")).alias("lower"),
                         (F.col("fit") + t * F.col("se")).alias("upper"))


def _bending(knots: list[float]) -> np.ndarray:
    """Integrals over [0, 1] of the products of the spline basis' second derivatives.

    They are quadratics between knots, where three-point Gauss quadrature is exact.
    """
    edges = np.array([0.0, *knots, 1.0])
    at, weight = np.polynomial.legendre.leggauss(3)
    half = np.diff(edges)[:, None] / 2
    t = (edges[:-1, None] + half * (at + 1)).ravel()
    second = np.stack([0 * t, 0 * t, 2 + 0 * t, 6 * t, *(6 * np.maximum(t - k, 0.0) for k in knots)])
    return (second * (half * weight).ravel()) @ second.T


def penalized_spline(points: DataFrame, x: str, y: str, knots: int = 6, grid: int = GRID,
                     level: float = 0.95) -> DataFrame:
    """Penalized cubic regression spline with smoothness chosen by restricted maximum likelihood.

    Basis: 1, t, t^2, t^3 and (t - k_j)^3_+ for ``knots`` interior knots at
    quantiles of the distinct x, where t is x scaled to [0, 1]. The integral of
    the curve's squared second derivative is penalized, also across wide gaps
    without points, so only a straight line is free. One Spark aggregate gives
    X'X, X'y and y'y; the penalty is chosen on the driver over a log grid.
    Returns ``x, fit, se, lower, upper``.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")) \
                .where(F.col("px").isNotNull() & F.col("py").isNotNull())
    s = pts.agg(F.count(F.lit(1)).alias("n"), F.min("px").alias("lo"), F.max("px").alias("hi"),
                F.count_distinct("px").alias("nd")).first()
    if s["nd"] is None or s["nd"] < knots + 4:
        return spark.createDataFrame([], SMOOTH_SCHEMA)
    n, lo, hi = s["n"], s["lo"], s["hi"]
    probs = [(j + 1) / (knots + 1) for j in range(knots)]
    qs = exact_quantiles(pts.select("px").distinct(), ["px"], probs)["px"]
    kappa = [(qs[p] - lo) / (hi - lo) for p in probs]

    def basis(tcol):
        cols = [F.lit(1.0), tcol, tcol * tcol, tcol * tcol * tcol]
        cols += [F.pow(F.greatest(tcol - F.lit(k), F.lit(0.0)), 3) for k in kappa]
        return cols

    tcol = (F.col("px") - F.lit(lo)) / F.lit(hi - lo)
    xs = basis(tcol)
    p = len(xs)
    framed = pts.select(*[c.alias(f"b{i}") for i, c in enumerate(xs)], "py")
    aggs = [F.sum(F.col(f"b{i}") * F.col(f"b{j}")).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(F.col(f"b{i}") * F.col("py")).alias(f"xy{i}") for i in range(p)]
    aggs.append(F.sum(F.col("py") * F.col("py")).alias("yy"))
    row = framed.agg(*aggs).first()
    XtX = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            XtX[i, j] = XtX[j, i] = row[f"xx{i}_{j}"]
    Xty = np.array([row[f"xy{i}"] for i in range(p)])
    yy = row["yy"]
    pen = _bending(kappa)
    scale = np.trace(XtX) / np.trace(pen)
    best = None
    for lam in np.logspace(-8, 8, 81) * scale:
        M = XtX + lam * pen
        try:
            Minv = np.linalg.inv(M)
        except np.linalg.LinAlgError:
            continue
        beta = Minv @ Xty
        rss = yy - 2 * beta @ Xty + beta @ XtX @ beta
        edf = float(np.trace(Minv @ XtX))
        if n - edf <= 0:
            continue
        penalized = rss + lam * beta @ pen @ beta
        if penalized <= 0:
            continue
        criterion = (n - 2) * math.log(penalized) + np.linalg.slogdet(M)[1] - (p - 2) * math.log(lam)
        if best is None or criterion < best[0]:
            best = (criterion, beta, Minv, rss, edf)
    if best is None:
        return spark.createDataFrame([], SMOOTH_SCHEMA)
    _, beta, Minv, rss, edf = best
    sigma2 = max(rss, 0.0) / (n - edf)
    t = t_quantile(0.5 + level / 2, n - edf)
    rows = []
    for g in range(grid):
        gx = hi if g == grid - 1 else lo + g * (hi - lo) / (grid - 1)
        tg = (gx - lo) / (hi - lo)
        b = np.array([1.0, tg, tg * tg, tg ** 3] + [max(tg - k, 0.0) ** 3 for k in kappa])
        fit = float(b @ beta)
        se = float(math.sqrt(max(sigma2 * (b @ Minv @ b), 0.0)))
        rows.append((float(gx), fit, se, fit - t * se, fit + t * se))
    return spark.createDataFrame(rows, SMOOTH_SCHEMA)
