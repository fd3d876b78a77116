import shutil
from datetime import date

import pandas as pd
import pytest

from saletide.cli import get_jobs, main
from tests.compare import run_reference_query


def test_every_job_prints_help(capsys):
    for name in get_jobs():
        with pytest.raises(SystemExit) as exc_info:
            main([name, "--help"])
        assert exc_info.value.code == 0 and "--input" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_prints_result_without_output_dir(market_dir, capsys):
    main(["history_overview", "--input", market_dir])
    assert "surplus_rows" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_forecasts_single_game_with_full_size_models(market_dir, tmp_path):
    options = "--app-ids elsewhere --n-sales 2 --as-of 2027-01-01 --families two_stage".split()
    main(["forecast_games", "--input", market_dir, "--output", str(tmp_path), *options])
    result = pd.read_parquet(tmp_path / "result")
    assert sorted(result.sale_number) == [1, 2] and result.start_date.min() > date(
        2027, 1, 1
    )
    (models,) = pd.read_parquet(tmp_path / "two_stage_models").models
    assert {(len(model["roots"]), model["depth"]) for model in models.values()} == {
        (400, 7)
    }


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_files_in_landing_dir(sample_dir, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shutil.copy(f"{sample_dir}/api_lookups.parquet", landing_dir)
    main(
        [
            "follow_lookups",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
            "--landing-dir",
            str(landing_dir),
        ]
    )
    assert "stored_records" in capsys.readouterr().out
    assert (
        len(pd.read_parquet(tmp_path / "out/ledger"))
        == run_reference_query(sample_dir, "collected_lookups").num_rows
    )
