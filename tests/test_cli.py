import inspect

import pytest

from tests.support import day, land, payload, values
from trackledger import cli


def test_creates_warehouse_loads_data_and_runs_report(spark, landing, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "report")
    land(
        landing,
        first=(day(1), payload(popularity=1)),
        second=(day(3), payload(popularity=2)),
    )
    cli.main(["create", warehouse_dir])
    cli.main(["catch-up", warehouse_dir, "--landing", landing.folder.location])
    assert "added=2" in capsys.readouterr().out
    cli.main(
        [
            "report",
            "dimension_as_of",
            warehouse_dir,
            "moment=2024-01-02",
            "--output",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "track_id", "popularity") == [
        ("t1", 1)
    ]


@pytest.mark.parametrize("command", cli.JOBS)
def test_required_job_parameters_are_exposed_as_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    usage = capsys.readouterr().out
    for parameter in list(inspect.signature(cli.JOBS[command]).parameters.values())[1:]:
        if parameter.default is parameter.empty and parameter.name != "run_time":
            assert f"--{parameter.name.replace('_', '-')}" in usage


def test_lists_all_reports_with_descriptions(capsys):
    cli.main(["reports"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.reports().keys()
        and "point_in_time_lookup" in descriptions
        and all(descriptions.values())
    )


def test_unknown_parameter_error_lists_valid_parameters(spark):
    with pytest.raises(SystemExit, match="moment"):
        cli.main(["report", "dimension_as_of", "anywhere", "when=2024-01-02"])


def test_rejects_missing_directories_and_invalid_versions(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(SystemExit, match="no warehouse"):
        cli.main(["merge", warehouse_dir])
    cli.main(["create", warehouse_dir])
    with pytest.raises(SystemExit, match="no landing folder"):
        cli.main(["load", warehouse_dir, "--landing", str(tmp_path / "elsewhere")])
    with pytest.raises(ValueError, match="states are 1 to 1"):
        cli.main(["restore", warehouse_dir, "--version", "0"])
