import json
from pathlib import Path

import pytest

from coppice.cli import build_parser, main
from coppice.sources.store import Store
from coppice.sources.tables import Table
from tests.support import (
    HIGH_RISK_TRANSACTION,
    LOW_RISK_TRANSACTION,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *flags])


def test_help_lists_commands_with_descriptions():
    help_text = " ".join(build_parser().format_help().split())
    assert "train-release Train a task's forests as logged runs" in help_text


def test_runs_query_by_name(spark, tiny, folder, capsys):
    assert run_cli("query", name="dataset_summary", data=tiny, output=folder) == 0
    assert "fraud_share" in capsys.readouterr().out
    assert Table(spark, folder).read().first().n_features == 8


def test_missing_input_prints_single_line_error(folder, capsys):
    assert run_cli("flower-compare", table=f"{folder}/absent.csv", output=folder) == 1
    assert (
        capsys.readouterr().err
        == f"coppice: input {folder}/absent.csv does not exist\n"
    )


def test_verify_pins_detects_changed_file(tmp_path, capsys):
    files_dir = tmp_path / "files"
    pins_dir = tmp_path / "pins"
    files_dir.mkdir()
    Path(files_dir, "notes.txt").write_text("first")
    assert run_cli("pin", files=files_dir, pins=pins_dir) == 0
    Path(files_dir, "notes.txt").write_text("second")
    assert run_cli("verify-pins", files=files_dir, pins=pins_dir) == 0
    assert "|notes.txt|changed|" in capsys.readouterr().out


def test_scores_inline_rows_after_setting_alias(spark, tiny, folder):
    store_path = Store(spark, tiny).copy_to(f"{folder}/store").root
    assert (
        run_cli(
            "set-alias",
            store=store_path,
            model_name="fraud_classifier",
            alias="trial",
            version=1,
        )
        == 0
    )
    rows_json = json.dumps([HIGH_RISK_TRANSACTION, LOW_RISK_TRANSACTION])
    model_uri = "models:/fraud_classifier@trial"
    assert (
        run_cli(
            "score-transactions",
            rows=rows_json,
            store=store_path,
            address=model_uri,
            output=folder,
        )
        == 0
    )
    scores_df = Table(spark, f"{folder}/scores").read()
    assert collect_sorted_tuples(
        scores_df, "txn_id", "model_version", "prediction"
    ) == [(0, 1, 1), (1, 1, 0)]


def test_stream_command_exits_after_processing_available_data(spark, tiny, folder):
    assert (
        run_cli(
            "stream-accuracy", source=f"{tiny}/prediction_log.parquet", output=folder
        )
        == 0
    )
    assert Table(spark, f"{folder}/daily_accuracy").has("batch-0")
