"""Putting two monthly series side by side.

Two ways of pairing months exist. ``pairs`` reproduces totals of a row-level
many-to-many join on the month (each side's measure is multiplied by the other
side's row count); ``aligned`` uses each side's true monthly total. Both are
computed from one aggregate per side and month, so the join itself pairs at
most one row per month and per side: the quadratic pair set is never built.
Where the pair set itself is wanted, ``month_pairs`` builds it on a grid of
cells so that no month is a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.functions.dates import month_bounds
from trendlab.storage import shared_dir


def in_years(month: Column, first_year: int, last_year: int) -> Column:
    lo, hi = month_bounds(first_year, last_year)
    return month.between(lo, hi)


def join_on_month(left: DataFrame, right: DataFrame, month: str = "monthOfYear", how: str = "inner") -> DataFrame:
    """Join two per-month aggregates; each holds at most one row per month."""
    return left.join(right, on=month, how=how)


def pairs_weighted(
    left_monthly: DataFrame,
    right_monthly: DataFrame,
    *,
    left_rows: str,
    left_sum: str,
    right_rows: str,
    right_sum: str,
    month: str = "monthOfYear",
) -> DataFrame:
    """Totals a row-level join on month would give, from per-month aggregates.

    In a month where the left side has ``n`` rows summing to ``V`` and the
    right side ``k`` rows summing to ``S``, joining the rows pairwise and then
    summing gives ``k*V`` and ``n*S``. Returns ``month, left_total, right_total``.
    """
    joined = join_on_month(left_monthly, right_monthly, month)
    return joined.select(
        F.col(month),
        (F.col(right_rows) * F.col(left_sum)).alias("left_total"),
        (F.col(left_rows) * F.col(right_sum)).alias("right_total"),
    )


def round_half_away(c: Column) -> Column:
    """Round to whole units, halves away from zero; a double stays a double."""
    return F.round(c, 0)


def _grid_side(
    df: DataFrame, cells: DataFrame, month: str, group_size: str, groups: str, replicas: str, own: str, other: str, tasks: int
) -> DataFrame:
    """One side of the pair grid: rows placed in their own group, copied across the other side's groups.

    Exact copies are counted first (a hash aggregate that drops copies inside
    each task before its shuffle). A distinct row with ``m`` copies is cut
    into pieces of at most ``group_size`` copies, each piece is hashed with
    its number into one of ``groups`` groups, and copied once per group of
    the other side. After the shuffle on the cell, each piece is expanded
    back into its copies inside the cell's own task.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    last_piece = F.ceil(F.col("_m") / F.col(group_size)) - F.lit(1)
    # The grid table holds one row per month present on both sides, so it is
    # broadcast: rows keep their place instead of being shuffled by month.
    return (
        counted.join(F.broadcast(cells), month)
        .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
        .withColumn("_copies", F.least(F.col(group_size), F.col("_m") - F.col("_piece") * F.col(group_size)))
        .withColumn(own, F.pmod(F.xxhash64(*cols, "_piece"), F.col(groups)))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(replicas) - 1)))
        .select(*cols, own, other, "_copies")
        # An explicit task count: adaptive execution merges partitions by
        # their input size, which here says nothing about the pairs a cell
        # produces, and it leaves explicitly numbered shuffles alone. Cells
        # stay spread even when the other side is broadcast, and a shuffle
        # join on the cell reuses this partitioning.
        .repartition(tasks, month, "_gl", "_gr")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .drop("_copy", "_copies")
    )


def month_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    month: str = "monthOfYear",
    pairs_per_task: int = 20_000_000,
) -> DataFrame:
    """Every pair of a left row and a right row with the same month.

    A row-level join on a key with only a few dozen values would give each
    month to one task, however large. Instead each month's ``n_left * n_right``
    pairs are laid out on a grid of ``L x R`` cells (counted from the data),
    about ``pairs_per_task`` pairs per cell, with ``L / R`` close to
    ``n_left / n_right`` so that the copies each side sends, ``n_left * R`` and
    ``n_right * L``, are balanced and as few as the cell size allows (the
    one-bucket-theta layout of Okcan and Riedewald, SIGMOD 2011). A left row
    lies in one grid row and is copied to every column; a right row lies in
    one column and is copied to every row, so each pair meets in exactly one
    cell and none is dropped or repeated. Groups of exact copies on either
    side are counted and cut into pieces spread over the grid, so a row copied
    many times never lands in one task. Placement hashes row contents, so a
    re-run task rebuilds the same cells. The per-month grid table holds one
    row per month present on both sides and is stored once as a reliable
    checkpoint. The join runs with
    ``spark.sql.shuffle.partitions`` tasks, each joining its cells in turn.
    Returns the left columns followed by the right columns other than
    ``month``.
    """
    left_cols = list(left.columns)
    right_cols = [c for c in right.columns if c != month]
    left_n = left.groupBy(month).agg(F.count(F.lit(1)).alias("_nl"))
    right_n = right.groupBy(month).agg(F.count(F.lit(1)).alias("_nr"))
    nl, nr = F.col("_nl").cast("double"), F.col("_nr").cast("double")
    cells_wanted = F.greatest(F.lit(1.0), F.ceil(nl * nr / F.lit(pairs_per_task)).cast("double"))
    rows_l = F.least(F.col("_nl"), F.greatest(F.lit(1), F.round(F.sqrt(cells_wanted * nl / nr)).cast("long")))
    shared_dir(left.sparkSession)
    cells = (
        left_n.join(right_n, month)
        .withColumn("_L", rows_l)
        .withColumn("_R", F.least(F.col("_nr"), F.greatest(F.lit(1), F.ceil(cells_wanted / F.col("_L")).cast("long"))))
        .select(
            month, "_L", "_R",
            F.ceil(F.col("_nl") / F.col("_L")).alias("_ql"),
            F.ceil(F.col("_nr") / F.col("_R")).alias("_qr"),
        )
        .checkpoint(eager=True)
    )
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lefts = _grid_side(left, cells, month, "_ql", "_L", "_R", own="_gl", other="_gr", tasks=tasks)
    rights = _grid_side(right, cells, month, "_qr", "_R", "_L", own="_gr", other="_gl", tasks=tasks)
    joined = lefts.join(rights, on=[month, "_gl", "_gr"], how="inner")
    return joined.select(*left_cols, *right_cols)
