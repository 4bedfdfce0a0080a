"""The command-line runner writes a job's result as Parquet."""

import os
import tempfile

import pytest

from podium.__main__ import find_job, main


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=scratch), "winners")
    assert main(["division_winners", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["competition_year", "competition_division"]
    assert written.count() == find_job("division_winners")(spark, sf001).count()


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
