"""Linear regression of one monthly series on another.

The split is a repeatable hash of the row key (see ``functions.hashing``). The
fit is MLlib's ``LinearRegression`` behind a ``VectorAssembler``: its sums are
aggregated on the executors and only the coefficients reach the driver. Fit
quality, residuals and predictions are then plain DataFrame expressions over
the scored table, so they stay distributed and are null, not an error, when a
split is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.functions.hashing import split_label
from trendlab.storage import shared_dir


class TooLittleData(ValueError):
    """Raised when a training set cannot determine a line."""


def assemble_features(df: DataFrame, inputs: Sequence[str], output: str = "features") -> DataFrame:
    """Append a vector column packing the numeric ``inputs``."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output).transform(df)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    return df.withColumn(column, vector_to_array(F.col(column)))


def label_split(df: DataFrame, key: str, *, seed: int = 42, train_buckets: int = 70) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a hash of ``key``."""
    return df.withColumn("split", split_label(key, seed, train_buckets))


@dataclass
class LineFit:
    """A fitted line and the labelled table it was fitted on."""

    model: PipelineModel
    labelled: DataFrame
    x: str
    y: str

    @property
    def regression(self):
        return self.model.stages[-1]

    @property
    def slope(self) -> float:
        return float(self.regression.coefficients[0])

    @property
    def intercept(self) -> float:
        return float(self.regression.intercept)

    def scored(self) -> DataFrame:
        """Every labelled row with ``prediction`` (null where x is null)."""
        pred = F.lit(self.slope) * F.col(self.x) + F.lit(self.intercept)
        return self.labelled.withColumn("prediction", pred)


def check_trainable(train: DataFrame, x: str) -> None:
    """Fail clearly unless at least two training rows with varying ``x`` exist."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if row["n"] < 2:
        raise TooLittleData(f"need at least two training rows to fit a line, got {row['n']}")
    if row["lo"] == row["hi"]:
        raise TooLittleData(f"'{x}' is constant over the training rows; the slope is undefined")


def fit_line(
    labelled: DataFrame,
    x: str,
    y: str,
    *,
    solver: str = "normal",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LineFit:
    """Ordinary least squares of ``y`` on ``x`` with an intercept and no penalty, on 'train' rows."""
    train = labelled.where(F.col("split") == "train")
    check_trainable(train, x)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[x], outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol=y, predictionCol="_ml_prediction",
                regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                solver=solver, maxIter=max_iter, tol=tol,
            ),
        ]
    )
    model = pipeline.fit(train.withColumn(y, F.col(y).cast("double")))
    return LineFit(model=model, labelled=labelled, x=x, y=y)


class NotConverged(RuntimeError):
    """The iterative solver stopped at its limit before the line was found."""


def converged_after(fit: LineFit, max_iter: int) -> int:
    """Iterations the solver took; an error if it used all it was allowed."""
    total = int(fit.regression.summary.totalIterations)
    if total >= max_iter:
        raise NotConverged(f"the solver stopped after {total} iterations without converging; raise max_iter")
    return total


def fit_report(fit: LineFit) -> DataFrame:
    """One row: slope, intercept, training RMSE and R², test RMSE, split sizes."""
    s = fit.scored()
    y = F.col(fit.y).cast("double")
    sq = (y - F.col("prediction")) * (y - F.col("prediction"))
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    agg = s.agg(
        F.sum(F.when(is_train, sq)).alias("sse"),
        F.count(F.when(is_train, 1)).alias("n_train"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.var_pop(F.when(is_train, y)).alias("var_train"),
        F.avg(F.when(is_test, sq)).alias("mse_test"),
    )
    return agg.select(
        F.lit(fit.slope).alias("slope"),
        F.lit(fit.intercept).alias("intercept"),
        F.sqrt(F.col("sse") / F.col("n_train")).alias("train_rmse"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var_train") * F.col("n_train"))).alias("train_r2"),
        F.sqrt("mse_test").alias("test_rmse"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
    )


def residuals(fit: LineFit, split: str, key: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of one split with ``prediction`` and ``residual`` = label − prediction, keyed by ``key``."""
    s = fit.scored().where(F.col("split") == split)
    return s.select(
        key, *extra, fit.y, "prediction", (F.col(fit.y) - F.col("prediction")).alias("residual")
    )


def solver_history(fit: LineFit) -> list[tuple[int, float]]:
    """Objective value per solver iteration, as reported by the training summary."""
    summary = fit.regression.summary
    return [(i, float(v)) for i, v in enumerate(summary.objectiveHistory)]


def grouped_lines(df: DataFrame, group: Sequence[str], x: str, y: str, min_rows: int = 3) -> DataFrame:
    """One least-squares line per group, from sufficient statistics in one aggregation.

    ``slope``, ``intercept`` and ``r2`` are null when ``x`` is constant; ``r2``
    is also null when ``y`` is constant. Groups with fewer than ``min_rows``
    rows are left out.
    """
    stats = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_slope(F.col(y).cast("double"), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y).cast("double"), F.col(x)).alias("_r2"),
        F.var_pop(F.col(y).cast("double")).alias("_var_y"),
        F.var_pop(F.col(x)).alias("_var_x"),
    )
    constant_x = F.col("_var_x") == 0
    return stats.where(F.col("n_rows") >= min_rows).select(
        *group,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(~constant_x, F.col("slope")).alias("slope"),
        F.when(~constant_x, F.col("intercept")).alias("intercept"),
        F.when(~constant_x & (F.col("_var_y") != 0), F.col("_r2")).alias("r2"),
    )


def two_way_regression(df: DataFrame, effects: Sequence[str], x: str, y: str) -> DataFrame:
    """Least squares of ``y`` on ``x`` with one effect per value of each of two columns.

    ``df`` holds exactly one row for every pair of their values. Subtracting
    both means and adding the overall one then leaves what the effects do not
    explain, so no column per effect is needed. Returns one row: ``slope``, its
    classical ``std_error``, ``r2_within`` (the share of what the effects leave
    of ``y`` that ``x`` explains, null if they leave nothing) and
    ``<effect>_count``. Fails if either column has a single value or the
    effects explain ``x`` entirely.
    """
    first, second = effects
    # The overall mean is the same for all rows, so the variances leave it out.
    left = lambda c: F.col(c) - F.avg(c).over(Window.partitionBy(first)) - F.avg(c).over(Window.partitionBy(second))
    rest = df.select(first, second, x, left(x).alias("_dx"), left(y).alias("_dy"))
    rows = F.count(F.lit(1))
    sums = rest.agg(
        (F.var_pop("_dx") * rows).alias("xx"), (F.covar_pop("_dx", "_dy") * rows).alias("xy"), (F.var_pop("_dy") * rows).alias("yy"),
        F.sum(F.pow(x, F.lit(2))).alias("size"),
        F.count_distinct(first).alias(f"{first}_count"), F.count_distinct(second).alias(f"{second}_count"),
    )
    n, m = F.col(f"{first}_count"), F.col(f"{second}_count")
    slope = F.try_divide("xy", "xx")
    unexplained = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    freedom = (n - 1) * (m - 1) - 1
    # Rounding leaves a trace of variation even where the effects explain everything.
    problem = F.when((n < 2) | (m < 2), F.lit(f"need at least two values of '{first}' and of '{second}'")).when(
        ~F.coalesce(F.col("xx") > F.col("size") * 1e-24, F.lit(False)), F.lit(f"'{x}' does not vary beyond the effects; the slope is undefined")
    )
    checked = F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(slope)
    return sums.select(
        checked.alias("slope"),
        F.sqrt(F.try_divide(unexplained, freedom * F.col("xx"))).alias("std_error"),
        F.try_divide(slope * F.col("xy"), F.col("yy")).alias("r2_within"),
        f"{first}_count", f"{second}_count",
    )


def bootstrap_slopes(df: DataFrame, order: str, x: str, y: str, *, draws: int = 1000, block: int = 3, seed: int = 42, coverage: float = 0.95) -> DataFrame:
    """Slope of ``y`` on ``x`` over a short series, and the range in which the slopes of resampled series lie.

    Each draw joins blocks of ``block`` successive rows into a series of the
    same length, so that what neighbouring months share is kept; the last row
    is followed by the first. Where a block starts comes from an md5 hash of
    seed, draw and block number, so every run and partitioning gives the same
    range. One row: ``slope``, ``lower``, ``upper``, and ``draws``, the number
    of draws that have a slope. The series is numbered in one task: it has a
    row per period, whatever the size of the tables behind it.
    """
    series = df.select(F.row_number().over(Window.orderBy(order)).alias("at"), F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    shared_dir(df.sparkSession)
    series = series.withColumn("at", F.col("at") - 1).checkpoint()
    n, least, most, slope = series.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.regr_slope("y", "x")).first()
    if n < 2:
        raise TooLittleData(f"need at least two rows to fit a line, got {n}")
    if least == most:
        raise TooLittleData(f"'{x}' is constant; the slope is undefined")
    drawn = df.sparkSession.range(draws).select(F.col("id").alias("draw"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
    number = F.floor(F.col("i") / block)
    text = F.concat_ws(":", F.lit(str(seed)), F.col("draw").cast("string"), number.cast("string"))
    start = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    drawn = drawn.select("draw", ((start % n + F.col("i") % block) % n).cast("int").alias("at"))
    slopes = drawn.join(series, "at").groupBy("draw").agg(F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("slope"))
    tail = (1 - coverage) / 2
    spread = slopes.agg(F.percentile("slope", F.array(F.lit(tail), F.lit(1 - tail))).alias("range"), F.count("slope").alias("draws"))
    return spread.select(F.lit(slope).alias("slope"), F.col("range")[0].alias("lower"), F.col("range")[1].alias("upper"), "draws")
