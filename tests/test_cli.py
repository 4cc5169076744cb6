"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from cardsieve.cli import main
from cardsieve.functions import slices
from cardsieve.models.classifier import UNTRAINED
from cardsieve.models.registry import ModelRegistry
from cardsieve.schema import TRANSACTION_SCHEMA, VERDICT_SCHEMA
from tests.builders import payment, make_verdict, write_parquet, write_text_files
from tests.sample_file import SAMPLE_LINES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_clean_commands_print_and_persist_stage_counts(run, tmp_path):
    raw_dir = write_text_files(
        tmp_path / "raw", dict.fromkeys(["a.txt", "b.txt"], SAMPLE_LINES)
    )
    clean_dir = tmp_path / "clean"
    assert "|a.txt|2|negative_customer|15|11|4|" in run(
        "clean-file", f"{raw_dir}/a.txt", clean_dir
    )
    assert "a.txt" not in run("clean-folder", raw_dir, clean_dir)
    assert "|2|34|4|8|8|20|14|" in run("audit", clean_dir, "--totals")
    assert run("report", clean_dir).count("|7|true|") == 2


def test_previews_imports_and_reports_on_text_files(run, tmp_path):
    raw_dir = write_text_files(
        tmp_path / "raw", {"a.txt": SAMPLE_LINES, "b.txt": ["7"]}
    )
    tables_dir = tmp_path / "tables"
    assert "a.txt" not in run("preview", raw_dir, "--only", "b.txt")
    assert "|a.txt|2|1|17|" in run("import", raw_dir, tables_dir)
    run(
        "import",
        write_text_files(tmp_path / "resent", {"a.txt": SAMPLE_LINES[:2]}),
        tables_dir,
        "--resent",
    )
    assert "|a.txt|false|1|0|6|0|" in run("run", "resent_file_changes", tables_dir)
    run("research-copy", tables_dir, tmp_path / "vault", tmp_path / "research")
    assert "|a.txt|3|nonpositive_amount|11|7|4|" in run(
        "run", "loaded_cleaning_audit", tmp_path / "research"
    )


def test_plan_accepts_options_and_superseded_lists_stale_paths(
    run, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(slices, "PARTS_PER_MERGE", 3)
    run(
        "run",
        "upsert_transaction_store",
        awkward_dir,
        "--output",
        tmp_path,
        "--set",
        "loads=3",
    )
    superseded_output = run("superseded", tmp_path)
    assert "/update-2-" in superseded_output and "/update-3-" not in superseded_output
    with pytest.raises(SystemExit, match="it has: loads"):
        run("run", "upsert_transaction_store", awkward_dir, "--set", "load=3")


def test_releases_saved_classifier(spark, run, tmp_path):
    version = ModelRegistry(spark, str(tmp_path)).save(UNTRAINED, "model")
    assert run("release", tmp_path) == f"{version}\n"
    assert run("release", tmp_path, version) == f"{version}(released)\n"


def test_writes_report_and_fails_if_output_exists(spark, run, awkward_dir, tmp_path):
    output_path = tmp_path / "report"
    run("run", "missing_tx_id_ranges", awkward_dir, "--output", output_path)
    assert spark.read.parquet(str(output_path)).count() > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("run", "history_overview", awkward_dir, "--output", output_path)


@pytest.mark.parametrize(
    "command",
    [
        "watch {raw} {root}",
        "clean-feed {payments} {root} --period week",
        "score-feed {payments} {tables}/stored_models.parquet {root}",
        "alert-bursts {payments} {root} --files-per-batch 5",
        "monitor-decisions {payments} {verdicts} {root}",
        "publish-verdicts {verdicts} {root}",
        "serve {payments} {root}-models {root}",
    ],
)
def test_streaming_command_processes_available_data_and_exits(
    run, awkward_dir, tmp_path, command
):
    write_text_files(tmp_path / "raw", {"a.txt": SAMPLE_LINES})
    write_parquet(tmp_path / "payments" / "0.parquet", [payment(1)], TRANSACTION_SCHEMA)
    write_parquet(
        tmp_path / "verdicts" / "0.parquet", [make_verdict(1, 1)], VERDICT_SCHEMA
    )
    folders = {
        name: tmp_path / name for name in ("raw", "payments", "verdicts", "root")
    }
    run(*command.format(tables=awkward_dir, **folders).split())
    assert list(folders["root"].rglob("part-*.parquet"))
