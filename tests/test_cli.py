"""Tests for the command-line interface."""

import pytest

from stayflow.cli import discover_jobs, main


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_job_writes_target_table_and_output(spark, golden, tmp_path, target):
    options = [
        "--source",
        golden,
        "--target",
        target.root,
        "--output",
        f"{tmp_path}/out",
    ]
    assert (
        main(["silver_properties", *options, "--as-of", "2025-07-01T06:00+00:00"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
    assert (
        target.read("silver_properties").filter("hour(_ingested_at) = 6").count() == 7
    )


def test_full_refresh_with_exact_revenue_prints_totals(spark, golden, capsys):
    assert main(["full_refresh", "--source", golden, "--revenue", "exact"]) == 0
    assert (
        "gold_property_performance|gold|7|7|1000.00"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_schema_option_requires_target(golden, capsys):
    with pytest.raises(SystemExit):
        main(["full_refresh", "--source", golden, "--schema", "dev"])
    assert "--schema needs --target" in capsys.readouterr().err


def test_missing_table_is_reported_without_traceback(spark, golden, target, caplog):
    assert main(["gold_report_run", "--source", golden, "--target", target.root]) == 2
    assert "gold_property_performance is not in" in caplog.text


def test_maintenance_commands_compact_and_list_superseded_folders(
    spark, target, capsys
):
    target.write("numbers", spark.range(2))
    target.append("numbers", spark.range(3))
    assert main(["compact", "--target", target.root]) == 0
    assert main(["superseded_folders", "--target", target.root]) == 0
    table_name, *folders = capsys.readouterr().out.split()
    assert (table_name, len(folders), target.read("numbers").count()) == (
        "numbers",
        2,
        5,
    )
