"""The command line entry point."""

from martflow.__main__ import main
from martflow.sources.warehouse import PRODUCTION, Warehouse


def test_daily_run_then_rerun(spark, sf0001, scratch, capsys):
    args = [
        "daily-run",
        "--tables", sf0001,
        "--warehouse", f"{scratch}/wh",
        "--staging", f"{scratch}/staging",
        "--run-date", "2026-01-01",
        "--run-time", "1767225600",
    ]
    assert main(args, spark) == 0
    first = capsys.readouterr().out
    assert main(args[:-1] + ["1767229200"], spark) == 0
    assert capsys.readouterr().out == first
    rows = Warehouse(spark, f"{scratch}/wh").read(PRODUCTION)
    assert rows.where("updated_at = 1767229200").count() > 0


def test_profile_prints_scores(spark, sf0001, capsys):
    assert main(["profile", "--tables", sf0001], spark) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == 18
