"""The command line lists the jobs and writes a job's result."""

import os
import tempfile

from starforge.__main__ import available, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in available():
        assert name in out


def test_writes_a_result(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "revenue_by_day")
    assert main(["revenue_by_day", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
