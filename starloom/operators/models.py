"""Statistical operators: z-scores, seeded k-means restarts, trend-and-season fits.

Only model parameters reach the driver (means, deviations, centroids, regression
coefficients); per-customer and per-month rows stay in DataFrames. The trend fit
solves the 3x3 normal equations per series from aggregated sums, so any number of
series (one per state, say) fit in one grouped aggregation.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import run_concurrently


def standardize_features(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / population deviation; a constant column gives 0.

    The statistics are one aggregate row joined back by broadcast.
    """
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols])
    x = df.crossJoin(F.broadcast(stats))
    return x.select(*df.columns, *[
        F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .otherwise(F.lit(0.0)).alias(f"{prefix}{c}") for c in cols])


def kmeans_best_of(df: DataFrame, cols: list[str], k: int = 3, restarts: int = 10, seed: int = 42,
                   max_iter: int = 300) -> tuple[KMeansModel, DataFrame]:
    """Euclidean k-means, best of ``restarts`` seeded starts by within-cluster sum of squares.

    Each start runs to convergence (tolerance 0, so it stops at a fixed point where
    no centroid moves); the starts are independent and run side by side, and ties in
    cost go to the lowest seed. Returns the best model and ``df`` with a ``cluster``
    column.
    """
    features = VectorAssembler(inputCols=cols, outputCol="_features").transform(df).cache()

    def start(i: int):
        return lambda: KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, featuresCol="_features",
                              predictionCol="cluster", distanceMeasure="euclidean").fit(features)

    fitted = run_concurrently({i: start(i) for i in range(restarts)}, workers=restarts)
    best, best_cost = None, None
    for i in range(restarts):
        cost = fitted[i].summary.trainingCost
        if best_cost is None or cost < best_cost:
            best, best_cost = fitted[i], cost
    out = best.transform(features).drop("_features").withColumn("cluster", F.col("cluster").cast("int"))
    features.unpersist()
    return best, out


def _solve_trend(s: dict[str, Column]) -> dict[str, Column]:
    """Least-squares coefficients of y on (1, t, dec) from the sums of one series.

    With no December or only Decembers the dummy is collinear with the intercept and
    its coefficient is 0; a one-point series has trend 0.
    """
    n, st, stt, sd, std, sy, sty, sdy = (s[k] for k in ["n", "st", "stt", "sd", "std", "sy", "sty", "sdy"])
    # Full model: Cramer's rule on [[n, st, sd], [st, stt, std], [sd, std, sd]] b = [sy, sty, sdy].
    det = n * (stt * sd - std * std) - st * (st * sd - std * sd) + sd * (st * std - stt * sd)
    b0 = (sy * (stt * sd - std * std) - st * (sty * sd - std * sdy) + sd * (sty * std - stt * sdy)) / det
    b1 = (n * (sty * sd - std * sdy) - sy * (st * sd - std * sd) + sd * (st * sdy - sty * sd)) / det
    b2 = (n * (stt * sdy - std * sty) - st * (st * sdy - sty * sd) + sy * (st * std - stt * sd)) / det
    # Reduced model without the dummy.
    det2 = n * stt - st * st
    r1 = F.when(det2 != 0, (n * sty - st * sy) / det2).otherwise(F.lit(0.0))
    r0 = (sy - r1 * st) / n
    full = (sd > 0) & (sd < n) & (F.abs(det) > F.lit(1e-9))
    return {"intercept": F.when(full, b0).otherwise(r0), "trend": F.when(full, b1).otherwise(r1),
            "december_effect": F.when(full, b2).otherwise(F.lit(0.0))}


def monthly_series(df: DataFrame, date_col: str, value_col: str, keys: list[str] | None = None,
                   peak_month: int = 12) -> DataFrame:
    """Monthly totals with t = 0-based position among the months present, and the peak dummy."""
    keys = keys or []
    m = (df.groupBy(*keys, F.year(date_col).alias("year"), F.month(date_col).alias("month"))
         .agg(F.sum(value_col).cast("double").alias("y")))
    w = Window.partitionBy(*keys).orderBy("year", "month") if keys else Window.orderBy("year", "month")
    return m.withColumn("t", (F.row_number().over(w) - 1).cast("double")).withColumn(
        "dec", (F.col("month") == peak_month).cast("double"))


def fit_trend(series: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per series: months, intercept, trend, december_effect, r2 and the last month.

    Sums are aggregated per series, the normal equations solved in column
    expressions, and residuals computed by joining the coefficients back.
    """
    keys = keys or []
    c, y, t, d = F.col, F.col("y"), F.col("t"), F.col("dec")
    sums = series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(t).alias("st"), F.sum(t * t).alias("stt"),
        F.sum(d).alias("sd"), F.sum(t * d).alias("std"), F.sum(y).alias("sy"), F.sum(t * y).alias("sty"),
        F.sum(d * y).alias("sdy"), F.max(F.struct("year", "month")).alias("_last"))
    coef = _solve_trend({k: c(k) for k in ["n", "st", "stt", "sd", "std", "sy", "sty", "sdy"]})
    fitted = sums.select(*keys, F.col("n").cast("int").alias("months"), *[v.alias(k) for k, v in coef.items()],
                         (F.col("sy") / F.col("n")).alias("_mean"), F.col("_last.year").alias("last_year"),
                         F.col("_last.month").alias("last_month"))
    joined = series.join(fitted, keys) if keys else series.crossJoin(fitted)
    pred = c("intercept") + c("trend") * t + c("december_effect") * d
    resid = joined.groupBy(*keys).agg(F.sum((y - pred) * (y - pred)).alias("_ssr"),
                                      F.sum((y - c("_mean")) * (y - c("_mean"))).alias("_sst"))
    out = fitted.join(resid, keys) if keys else fitted.crossJoin(resid)
    r2 = F.when(c("_sst") > 0, 1 - c("_ssr") / c("_sst"))
    return out.select(*keys, "months", "intercept", "trend", "december_effect", r2.alias("r2"),
                      "last_year", "last_month")


def forecast(fit: DataFrame, horizon: int = 3, keys: list[str] | None = None, peak_month: int = 12) -> DataFrame:
    """Predictions for the next ``horizon`` months, rounded half to even to 2 places."""
    keys = keys or []
    c = F.col
    x = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = c("months") - 1 + c("step")
    dec = (((c("last_month") + c("step")) % 12) == (peak_month % 12)).cast("double")
    value = c("intercept") + c("trend") * t + c("december_effect") * dec
    last = F.make_date(c("last_year"), c("last_month"), F.lit(1))
    return x.select(*keys, c("step").cast("int").alias("step"),
                    F.date_format(F.add_months(last, c("step")), "yyyy-MM").alias("period"),
                    F.bround(value, 2).alias("forecast"), "r2")

