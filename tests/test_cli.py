"""End-to-end CLI tests, using local files as a stub for the API."""

import json

import pytest

from railtally.cli import main
from railtally.sources.inputs import TRAIN_RUNS
from tests.builders import add_file, run
from tests.worked_example import build_example_runs


@pytest.fixture
def command(spark, warehouse, tmp_path, capsys):
    """Run a command on the test project; return its exit status and stdout with spaces removed."""

    def run_command(name, *args):
        status = main(
            [name, str(tmp_path / "project"), *args, "--namespace", warehouse.namespace]
        )
        return status, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_refresh_then_report_check_and_sql(command, warehouse, tmp_path):
    for day in ("2023-05-01", "2023-05-02"):
        (tmp_path / day).write_text(
            json.dumps([r for r in build_example_runs() if r["departureDate"] == day])
        )
    api_args = ["--endpoint", f"{tmp_path.as_uri()}/", "--end", "2023-05-02"]

    status, stdout = command("refresh", *api_args, "--start", "2023-05-01")
    assert status == 0
    assert "|gold|passed|5|0|" in stdout
    assert "|[1,2,5]|5|2|0.4|0|17|3.4|3|" in command("report")[1]
    assert "_silver.f_stop:stop_sk," in command("tables")[1]
    status, stdout = command("check")
    assert (status, stdout.count("|true|")) == (0, 23)

    (tmp_path / "2023-05-02").write_text("[]")
    assert command("load", *api_args, "--start", "2023-05-02") == (
        0,
        "Loaded2023-05-02\n",
    )
    assert (
        "|7|"
        in command("sql", f"SELECT count(*) FROM {warehouse.namespace}_bronze.runs")[1]
    )


def test_failed_check_sets_nonzero_exit_status(command, tmp_path):
    add_file(tmp_path, TRAIN_RUNS, [run(1), run(1)])
    status, stdout = command("build", "--runs", str(tmp_path / "train_runs.parquet"))
    assert status == 1
    assert "|gold|skipped|" in stdout


def test_reversed_date_range_is_usage_error(command, capsys):
    with pytest.raises(SystemExit):
        command(
            "load",
            "--responses",
            "unused",
            "--start",
            "2023-05-02",
            "--end",
            "2023-05-01",
        )
    assert "reversed" in capsys.readouterr().err


def test_query_writes_full_result(spark, unruly_data, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "event_field_profile", unruly_data, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 14
