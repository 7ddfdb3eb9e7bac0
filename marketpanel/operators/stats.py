"""Statistics over aligned series: alignment, correlation and regression.

Alignment puts two (or all) series on the union of their dates and fills gaps
first from the next later value, then from the last earlier one. A pair of
series is one aligned series, keyed by a ``pair`` column so that many pairs can
run side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.columns import fixed2, safe_corr
from marketpanel.functions.distributions import t_two_sided_p_udf
from marketpanel.operators.series import fill_gaps


def align_pairs(df: DataFrame, key: str, order: str, value: str, pairs: DataFrame) -> DataFrame:
    """Align every pair of series in ``pairs`` (``x_code``, ``y_code``) on the union of its dates, gap-filled.

    Each pair becomes its own partition: the series are joined to the pairs table
    (a pair lists two keys, so a series row lands in as many pairs as name it),
    grouped per ``(pair, date)``, and filled by windows partitioned by the pair.
    Returns ``(pair, x_code, y_code, <order>, x, y)``.
    """
    pairs = pairs.select(
        F.concat_ws("\t", "x_code", "y_code").alias("pair"), "x_code", "y_code"
    )
    sides = pairs.select("pair", "x_code", "y_code", F.explode(F.array(F.col("x_code"), F.col("y_code"))).alias(key)).distinct()
    rows = df.select(key, order, value).join(sides, key)
    wide = rows.groupBy("pair", "x_code", "y_code", order).agg(
        F.max(F.when(F.col(key) == F.col("x_code"), F.col(value))).alias("x0"),
        F.max(F.when(F.col(key) == F.col("y_code"), F.col(value))).alias("y0"),
    )
    return wide.select(
        "pair", "x_code", "y_code", order,
        fill_gaps("x0", "pair", order).cast("double").alias("x"),
        fill_gaps("y0", "pair", order).cast("double").alias("y"),
    )


def align_pair(df: DataFrame, key: str, order: str, value: str, a: str, b: str) -> DataFrame:
    """:func:`align_pairs` for one pair ``(a, b)``."""
    pairs = df.sparkSession.createDataFrame([(a, b)], "x_code string, y_code string")
    return align_pairs(df, key, order, value, F.broadcast(pairs))


def pair_correlation(aligned: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """Per aligned pair: n, sample Pearson r and r squared; NULL r if constant or n < 2."""
    out = aligned.groupBy("pair", "x_code", "y_code").agg(
        F.count(F.lit(1)).alias("n"), safe_corr("x", "y").alias("r")
    )
    return out.select(
        F.col("x_code").alias("code_a"), F.col("y_code").alias("code_b"), "n", "r",
        (F.col("r") * F.col("r")).alias("r_squared"),
    )


def regression_terms(aligned: DataFrame) -> DataFrame:
    """Per pair: n, OLS slope and intercept of y on x, r, r squared, slope standard error and p-value."""
    x, y = F.col("x"), F.col("y")
    agg = aligned.groupBy("pair", "x_code", "y_code").agg(
        F.regr_count(y, x).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        safe_corr("x", "y").alias("r"),
    )
    r2 = F.col("r") * F.col("r")
    resid = F.greatest(F.lit(0.0), (F.lit(1.0) - r2) * F.col("syy"))
    dof = F.col("n") - 2
    stderr = F.sqrt(F.try_divide(F.try_divide(resid, dof.cast("double")), F.col("sxx")))
    agg = agg.withColumn("r_squared", r2).withColumn("stderr", F.when(F.col("slope").isNotNull(), stderr))
    t = F.when(F.col("stderr") > 0, F.col("slope") / F.col("stderr")).when(
        F.col("stderr") == 0, F.lit(float("inf"))
    )
    p = F.when(F.col("slope").isNotNull() & (dof > 0), t_two_sided_p_udf(t, dof.cast("double")))
    return agg.withColumn("p_value", p)


def linear_regression(aligned: DataFrame, x_code: str, y_code: str) -> DataFrame:
    terms = regression_terms(aligned)
    return terms.select("x_code", "y_code", "n", "slope", "intercept", "r", "r_squared", "stderr", "p_value")


def regression_fit(aligned: DataFrame, order: str = "trade_date") -> DataFrame:
    """Fitted ``slope * x + intercept`` per aligned row and the equation label."""
    terms = regression_terms(aligned).select("pair", "slope", "intercept")
    out = aligned.join(terms, "pair")
    label = F.concat(F.lit("Y="), fixed2("slope"), F.lit(" * X + "), fixed2("intercept"))
    return out.select(
        order, "x", "y", (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted"), label.alias("label")
    )
