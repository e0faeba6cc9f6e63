"""The command line lists the jobs and runs one into an output folder."""

from trendlab.__main__ import main
from trendlab.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(JOBS)


def test_run_writes_the_result(spark, data_dir, scratch):
    source, out = f"{data_dir}/sf0.001", f"{scratch}/out"
    assert main(["run", "monthly_volume_vs_crash_count", "--source", source, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["liquorSold", "Crashes", "monthOfYear"]
    expected = JOBS["monthly_volume_vs_crash_count"](spark, source)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
