"""End-to-end tests for the CLI commands."""

import pytest

from telemark.cli import main
from tests.support import get_data_dir


@pytest.fixture
def small_data():
    return ["--data", get_data_dir("sf0.001")]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "usage per date over two weeks" in capsys.readouterr().out


def test_dashboard_shows_monitor_findings(small_data, tmp_path, capsys):
    common_args = [*small_data, "--store", str(tmp_path), "--as-of", "2025-06-26T22:00"]
    main(["monitor", "queries", *common_args])
    assert "optimization_suggestion" in capsys.readouterr().out
    main(["dashboard", "queries", *common_args])
    assert "MEDIUM" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, small_data, tmp_path):
    output_path = str(tmp_path / "usage")
    main(
        [
            "query",
            "daily_usage",
            *small_data,
            "--as-of",
            "2025-05-25",
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 3


def test_setup_exits_with_error_on_missing_inputs(tmp_path):
    with pytest.raises(SystemExit, match="not found: billing"):
        main(["setup", "--data", str(tmp_path), "--store", str(tmp_path)])
