"""End-to-end CLI tests, from argument parsing to persisted tables."""

from datetime import date

import pytest

from meterline.cli import main
from meterline.registry import get_all_jobs
from meterline.sources.exports import export_raw_trips, export_zone_file
from tests.comparison import assert_matches_definition, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command with the given options and reads its output."""

    def run_command(*command: str, **options):
        output_path = tmp_path_factory.mktemp("output") / "rows"
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command, *flags, f"--output={output_path}"])
        return spark.read.parquet(str(output_path))

    return run_command


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_nightly_run_writes_queryable_tables(spark, run, odd_dir, tmp_path):
    report_df = run(
        "nightly",
        raw=export_raw_trips(spark, odd_dir),
        zones=export_zone_file(spark, odd_dir),
        bronze=tmp_path / "bronze",
        silver=tmp_path / "silver",
        run_date="2017-04-04",
    )
    assert_matches_definition(report_df, odd_dir, "raw_to_daily_report")
    checks_df = run(
        "sql", "SELECT * FROM quality_report", warehouse=tmp_path / "silver"
    )
    assert checks_df.count() == 24


def test_accepts_job_specific_parameters(run, odd_dir):
    daily_df = run("daily_volume_anomalies", data=odd_dir, run_date="2009-01-01")
    assert collect_sorted_rows(daily_df.select("trip_date")) == [
        (date(1969, 12, 31),),
        (date(2008, 12, 31),),
    ]


def test_streaming_output_can_be_queried_by_another_command(run, odd_dir, tmp_path):
    run("stream_zone_board", data=odd_dir, warehouse=tmp_path, files_per_batch=2)
    board_df = run(
        "sql", "SELECT * FROM zone_board", warehouse=tmp_path, database="reader"
    )
    assert_matches_definition(board_df, odd_dir, "stream_zone_board")
    assert len(list(tmp_path.glob("zone_board_changes/load_no=*"))) == 2
