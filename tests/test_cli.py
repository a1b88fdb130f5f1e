"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import pytest

from sellwise.__main__ import main
from sellwise.plans import volume
from sellwise.sources.tables import read_table


def test_cli_writes_the_job_result(spark, small, scratch):
    assert main(["volume_group_stats", "--base", small, "--output", scratch + "/out"]) == 0
    written = spark.read.parquet(scratch + "/out")
    expected = volume.volume_group_stats(spark, small)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_cli_continues_the_lasting_table(spark, small, scratch):
    places = ["--table", f"{scratch}/table", "--quarantine", f"{scratch}/quarantine", "--log", f"{scratch}/log"]
    assert main(["sellout_monthly_merge", "--base", small, *places]) == 0
    rows = spark.read.parquet(f"{scratch}/table").count()
    assert main(["sellout_monthly_merge", "--base", small, *places]) == 0
    assert spark.read.parquet(f"{scratch}/table").count() == rows > 0
