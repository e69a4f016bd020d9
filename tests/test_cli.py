"""The command-line runner lists every job and writes a job's result."""

import os

from subledger.__main__ import available_jobs, main


def test_lists_and_runs_a_job(spark, sf0001, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "mart_customer_360" in listed and "run_quality_checks" in listed and len(listed) == len(available_jobs())
    out = os.path.join(scratch, "m1")
    assert main(["mart_revenue_monthly", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_quality_run_reports_all_checks_and_fails(spark, data_root, scratch):
    out = os.path.join(scratch, "report")
    code = main(["run_quality_checks", os.path.join(data_root, "odd"), out])
    report = spark.read.parquet(out)
    assert report.count() == 41
    assert code == (1 if report.where("not passed").count() else 0)
