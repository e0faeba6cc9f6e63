"""Every job's plan avoids the operators that do not scale."""

import pytest

from trendlab.catalog import JOBS

# Physical operators that pair every row with every row, or hand rows to
# Python workers (row-wise and Arrow UDFs, grouped and mapped pandas functions).
UNSCALABLE = [
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
    "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas", "MapInArrow",
]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_cross_product_or_python_udf(spark, data_dir, name, capsys):
    df = JOBS[name](spark, f"{data_dir}/sf0.001")
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan" in plan or "LocalTableScan" in plan or "Range" in plan
    assert [op for op in UNSCALABLE if op in plan] == []


@pytest.mark.parametrize("name", ["yearly_volume_vs_crashes"])
def test_unused_columns_of_sales_lines_are_not_shuffled(spark, data_dir, name):
    plan = JOBS[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert [line for line in exchanges if "item_description" in line] == []
