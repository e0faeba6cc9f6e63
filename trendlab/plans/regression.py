"""Regressions of monthly crashes on monthly liquor volume.

The monthly table is computed once, stored as a reliable checkpoint and then
reused for the split, the fit, the metrics and the predictions, so none of
them recomputes the scans and aggregations behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.operators.regression import (
    converged_after,
    LineFit,
    assemble_features,
    features_as_array,
    fit_line,
    fit_report,
    grouped_lines,
    label_split,
    residuals,
    solver_history,
)
from trendlab.functions.hashing import split_label
from trendlab.operators.reports import actual_vs_predicted as pair_actual_predicted
from trendlab.plans.inputs import MONTH, crashes, distinct_sales
from trendlab.plans.monthly import (
    FIRST_YEAR,
    LAST_YEAR,
    monthly_aligned_comparison,
    volume_vs_crash_count_plan,
    volume_vs_severity_plan,
)
from trendlab.storage import shared_dir

SEED = 42
X, Y = "liquorSold", "Crashes"


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def monthly_training_table(monthly: DataFrame, x: str = X, y: str = Y, seed: int = SEED) -> DataFrame:
    """Months with both values, labelled 'train' or 'test' by a hash of the month key."""
    complete = monthly.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return label_split(complete, MONTH, seed=seed)


def _count_fit(spark, source, seed=SEED, solver="normal", **kw) -> LineFit:
    return _fit_stored(_stored(volume_vs_crash_count_plan(spark, source)), seed, solver, **kw)


def _fit_stored(monthly: DataFrame, seed=SEED, solver="normal", **kw) -> LineFit:
    return fit_line(monthly_training_table(monthly, seed=seed), X, Y, solver=solver, **kw)


def monthly_crash_regression(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Line predicting monthly crash rows from monthly litres (joined-row table); fit quality."""
    return fit_report(_count_fit(spark, source, seed))


def monthly_severity_regression(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Line predicting monthly summed severity from monthly litres (joined-row table)."""
    monthly = _stored(volume_vs_severity_plan(spark, source))
    return fit_report(fit_line(monthly_training_table(monthly, seed=seed), X, Y))


def monthly_aligned_regression(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Line predicting true monthly distinct crash cases from true monthly litres."""
    monthly = _stored(monthly_aligned_comparison(spark, source))
    labelled = monthly_training_table(monthly, "liquor_sold", "crashes", seed)
    return fit_report(fit_line(labelled, "liquor_sold", "crashes"))


def regression_feature_table(spark: SparkSession, source: str) -> DataFrame:
    """Months with a one-element feature list holding litres, and the crash-row label."""
    monthly = volume_vs_crash_count_plan(spark, source).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    return features_as_array(assemble_features(monthly, [X])).select(MONTH, "features", Y)


def month_train_test_split(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Each complete month's side of the repeatable 70/30 hash split."""
    return monthly_training_table(volume_vs_crash_count_plan(spark, source), seed=seed).select(MONTH, "split")


def regression_training_residuals(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Prediction and residual of the fitted line for every training month."""
    return residuals(_count_fit(spark, source, seed), "train", MONTH).select(MONTH, Y, "prediction", "residual")


def regression_holdout_predictions(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Prediction and residual of the fitted line for every held-out month."""
    return residuals(_count_fit(spark, source, seed), "test", MONTH, [X]).select(MONTH, X, Y, "prediction", "residual")


def actual_vs_predicted(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Held-out months with actual and predicted crash rows, paired by month."""
    scored = _count_fit(spark, source, seed).scored().where(F.col("split") == "test")
    return pair_actual_predicted(scored, MONTH, Y)


def regression_score_all_months(spark: SparkSession, source: str, *, seed: int = SEED) -> DataFrame:
    """Every month of the monthly table scored by the fitted line, marked train, test or neither."""
    monthly = _stored(volume_vs_crash_count_plan(spark, source))
    fit = _fit_stored(monthly, seed)
    labelled = monthly.withColumn(
        "split", F.when(F.col(X).isNotNull() & F.col(Y).isNotNull(), split_label(MONTH, seed))
    )
    pred = F.lit(fit.slope) * F.col(X) + F.lit(fit.intercept)
    return labelled.select(MONTH, X, Y, pred.alias("prediction"), "split")


DIAGNOSTICS_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("objective", T.DoubleType(), False),
    ]
)


def regression_solver_diagnostics(spark: SparkSession, source: str, *, seed: int = SEED, max_iter: int = 100) -> DataFrame:
    """Iteration count and objective value per iteration of the iterative (L-BFGS) solver."""
    fit = _count_fit(spark, source, seed, solver="l-bfgs", max_iter=max_iter, tol=1e-9)
    total = converged_after(fit, max_iter)
    history = spark.createDataFrame(solver_history(fit), DIAGNOSTICS_SCHEMA)
    return history.select(
        "iteration", "objective", F.lit(total).alias("total_iterations"), F.lit("l-bfgs").alias("solver")
    )


def monthly_regression_iterative(spark: SparkSession, source: str, *, seed: int = SEED, max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """The monthly crash line found by iterative minimisation (L-BFGS) of the squared error."""
    fit = _count_fit(spark, source, seed, solver="l-bfgs", max_iter=max_iter, tol=tol)
    iterations = converged_after(fit, max_iter)
    return fit.labelled.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(fit.slope).alias("slope"), F.lit(fit.intercept).alias("intercept"), F.lit(max(iterations, 1)).alias("iterations")
    )


def county_monthly_regressions(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, min_months: int = 3) -> DataFrame:
    """Per county, a line of distinct crash cases on litres across the months of the study years.

    All counties are fitted in one aggregation from sufficient statistics; no
    per-county loop runs on the driver.
    """
    s = (
        distinct_sales(spark, source, first_year, last_year)
        .where(F.col("county_number").isNotNull())
        .groupBy("county_number", MONTH)
        .agg(F.sum("volume_sold_liters").alias("x"))
        .where(F.col("x").isNotNull())
    )
    c = (
        crashes(spark, source, ["case_number", "county_number"], first_year, last_year)
        .where(F.col("county_number").isNotNull())
        .groupBy("county_number", MONTH)
        .agg(F.count_distinct("case_number").alias("y"))
    )
    lines = grouped_lines(s.join(c, ["county_number", MONTH]), ["county_number"], "x", "y", min_months)
    return lines.select("county_number", F.col("n_rows").alias("n_months"), "slope", "intercept", "r2")
