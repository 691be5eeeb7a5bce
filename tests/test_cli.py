"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

from pricepanel import __main__ as cli
from pricepanel import jobs


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_summary" in listed and "dashboard_reports" in listed
    assert set(listed) == set(cli.available())
    assert all(callable(getattr(jobs, n)) for n in listed)


def test_runs_a_job(spark, sf0001, tmp_path, capsys):
    out = tmp_path / "summary"
    assert cli.main(["daily_summary", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == jobs.daily_summary(spark, sf0001).count()
