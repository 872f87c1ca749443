"""Tests for the command-line interface."""

import pytest

from fairlot import cli
from fairlot.schemas import RAW_LISTINGS
from tests import samples
from tests.support import write_landing_file


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(run, capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"fairlot {command}" in capsys.readouterr().out


def test_scores_raw_listings_and_exports_csv(run, tmp_path, capsys):
    input_args = f"--raw {write_landing_file(tmp_path / 'raw', samples.RAW_ADS, RAW_LISTINGS)} --bundles {samples.write_bundles(tmp_path)}"
    rate_args = f"--history {samples.write_rate_history(tmp_path).history}"
    assert (
        run(
            f"score {input_args} {rate_args} --output {tmp_path}/valued --run-time 2026-07-20"
        )
        == 0
    )
    assert capsys.readouterr().out.count("2026-07-20") == 3
    assert (
        run(f"export-csv --table {tmp_path}/valued --export {tmp_path}/csv --show 0")
        == 0
    )
    assert "Irupal" in "".join(
        file.read_text() for file in tmp_path.glob("csv/*/*.csv")
    )


def test_user_errors_are_logged_without_traceback(run, tmp_path, caplog):
    assert run(f"curate --raw {tmp_path}/absent --output {tmp_path}/curated") == 1
    assert "input not found" in caplog.text
    assert run(f"query --name nothing --data-dir {tmp_path}") == 1
    assert "price_outliers" in caplog.text
