"""Test the command-line interface."""

import pytest

from sensorlake.cli import get_commands, main
from sensorlake.operators.integrity import IntegrityError
from sensorlake.queries.series import PERIOD_SUMMARY_SQL
from tests.comparison import assert_matches_sql


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in get_commands())


def test_passes_options_to_query_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "latest_readings",
            sample_dir,
            "--count",
            "2",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_job_writes_to_output_dir_and_prints_result(sample_dir, warehouse, capsys):
    main(
        [
            "outliers",
            sample_dir,
            "--out-dir",
            warehouse.folder,
            "--fence",
            "3",
            "--show",
            "1",
        ]
    )
    assert "tipo_outlier" in capsys.readouterr().out
    assert warehouse.table("outlier_snapshot").exists()


def test_job_output_dir_can_be_used_as_downstream_input(
    spark, sample_dir, warehouse, tmp_path
):
    main(["write_timeseries", sample_dir, "--out-dir", warehouse.folder])
    main(["period_summary", warehouse.folder, "--save", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), PERIOD_SUMMARY_SQL, sample_dir
    )
    main(
        [
            "read_timeseries",
            warehouse.folder,
            "2024-08-20",
            "2024-09-10",
            "--save",
            str(tmp_path / "period"),
        ]
    )
    period_sql = (
        "SELECT * FROM mediciones WHERE fecha >= '2024-08-20' AND fecha < '2024-09-10'"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "period")).drop("mes"), period_sql, sample_dir
    )


def test_boolean_flag_requires_no_value(spark, awkward_dir):
    with pytest.raises(IntegrityError):
        main(["backfill_keys", awkward_dir, "--strict"])
