"""The command-line entry point."""

from __future__ import annotations

from hearth.__main__ import _jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "extract_archive" in out and "market_price_stats" in out
    assert all(name in out for name in _jobs())


def test_runs_a_job_and_writes(spark, sf0001, scratch):
    assert main(["http_status_report", sf0001, "--out", scratch]) == 0
    assert spark.read.parquet(scratch).count() > 0
