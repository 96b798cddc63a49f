"""End-to-end CLI tests, from file ingestion to reporting."""

from __future__ import annotations

import shlex

import pytest

from curbside.cli import main
from curbside.jobs import find_jobs
from curbside.plans.access.script import ZONE_REPORT_SCRIPT
from curbside.schemas import STANDARD_TRIP_HEADER
from curbside.sinks.tables import read_table, create_scratch_namespace
from curbside.sources.sql import run_script
from tests.comparison import assert_rows_equal
from tests.datasets import ZONE_HEADER, make_trip, format_trip_line

TIME_COLUMN_ARGS = (
    "--time-column tpep_pickup_datetime --time-column tpep_dropoff_datetime"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that replaces ``{trips}`` and ``{zones}`` with paths to small CSVs."""
    paths = {"trips": tmp_path / "trips.csv", "zones": tmp_path / "zones.csv"}
    paths["trips"].write_text(
        f"{STANDARD_TRIP_HEADER}\n{format_trip_line(make_trip(1))}\n"
    )
    paths["zones"].write_text(f"{ZONE_HEADER}\n1,North,Harbor,Core\n2,South,NA,Core\n")

    def run_command(command: str) -> str:
        main([arg.format(**paths) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_loads_files_into_tables_and_builds_reports(spark, run, tmp_path):
    namespace = create_scratch_namespace(spark)
    run(f"load-chunks --source {{trips}} --table {namespace}.trips {TIME_COLUMN_ARGS}")
    run(f"append --source {{trips}} --table {namespace}.trips")
    run(f"load --source {{zones}} --table {namespace}.zones --no-position")
    run(
        f"report --trips {namespace}.trips --zones {namespace}.zones --output {namespace}.report"
    )
    run(f"export --report {namespace}.report --path {tmp_path}/export")
    run(f"compact --table {namespace}.trips")
    run(f"daily 2021-03-14 --trips {namespace}.trips --table {namespace}.daily")

    labels_df = read_table(spark, f"{namespace}.report").select(
        "pickup_loc", "dropoff_loc"
    )
    assert_rows_equal(labels_df, [("North/Harbor", "South/")] * 2)
    assert spark.read.csv(f"{tmp_path}/export", header=True).count() == 2
    assert "3160" in run(f"""sql 'SELECT "total_cents" FROM {namespace}.daily'""")


def test_script_runs_both_join_syntaxes_in_auto_created_namespace(spark, run, tmp_path):
    spark.sql("DROP NAMESPACE IF EXISTS public CASCADE")
    lines = [format_trip_line(make_trip(i, minutes=i)) for i in range(150)]
    (tmp_path / "trips.csv").write_text("\n".join([STANDARD_TRIP_HEADER, *lines]))
    run(f"append --source {{trips}} --table public.yellow_taxi_data {TIME_COLUMN_ARGS}")
    run("load --source {zones} --table public.zones --no-position")
    limited_script, full_script = (
        ZONE_REPORT_SCRIPT.format(namespace="public", limit=n) for n in (100, "ALL")
    )
    (tmp_path / "report.sql").write_text(limited_script)
    output = run(f"script {tmp_path}/report.sql --concat-skips-null --show 999")
    assert output.count("North/Harbor|South/Harbor") == 200
    for limited_df, full_df in zip(
        run_script(spark, limited_script), run_script(spark, full_script), strict=True
    ):
        preview = set(limited_df.collect())
        assert len(preview) == 100 and preview < set(full_df.collect())


def test_profile_and_follow_commands(run, tmp_path):
    assert "TIMESTAMP WITHOUT TIME ZONE" in run(
        f"profile --source {{trips}} {TIME_COLUMN_ARGS}"
    )
    assert "set_aside" in run(
        f"follow --source {tmp_path}/z*.csv --folder {tmp_path}/load"
    )


def test_runs_job_by_name(spark, run, small_data, tmp_path):
    run(f"run table_shape --data {small_data} --output {tmp_path}/shapes")
    assert read_table(spark, f"{tmp_path}/shapes").columns[:2] == ["file_id", "feed"]


def test_every_job_has_a_docstring():
    assert all(job.__doc__ for job in find_jobs().values())


def test_malformed_date_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("daily 14.03.2021 --trips t --table d")
