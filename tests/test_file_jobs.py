"""Tests for cleaning text files on disk into a store: success markers, reruns, interruptions and redeliveries."""

from pathlib import Path

import pytest

from cardsieve.jobs.clean_files import clean_file, clean_folder, resume_from_listing
from cardsieve.jobs.quality_study import run_quality_profile
from cardsieve.operators.audit import build_run_report
from cardsieve.plans.files import cleaning_totals
from cardsieve.schema import FILE_SCHEMA, LINE_SCHEMA, LISTING_SCHEMA
from cardsieve.sources.cleaned_store import CleanedStore, Draft
from cardsieve.sources.tables import create_local_dataframe
from cardsieve.streaming.intake import watch_folder
from tests.builders import START, numbered_lines, write_parquet, write_text_files
from tests.compare import assert_same_rows, collect_rows
from tests.interruptions import interrupted
from tests.sample_file import (
    EMPTY_FUNNEL,
    HEADER,
    SAMPLE_FUNNEL,
    SAMPLE_KEPT_IDS,
    SAMPLE_LINES,
)

ONE_ROW = ["42,2019-08-22 06:51:03,0,711,70.91,24663,0,0,0"]


@pytest.fixture
def raw(tmp_path) -> Path:
    return tmp_path / "raw"


@pytest.fixture
def clean(tmp_path) -> Path:
    return tmp_path / "clean"


def read_stored_ids(spark, root: Path) -> dict[str, list[int]]:
    store = CleanedStore(spark, str(root))
    rows = collect_rows(store.read().select("source_file", "tx_id"))
    return {
        name: sorted(tx_id for file, tx_id in rows if file == name)
        for name in store.completed_files()
    }


def get_modification_times(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_clean_file_names_output_after_input_and_is_idempotent(spark, raw, clean):
    write_text_files(raw, {"a.txt.b.txt": SAMPLE_LINES, "other.txt": ONE_ROW})
    assert clean_file(spark, str(raw / "a.txt.b.txt"), str(clean)) == {
        "a.txt.b.txt": SAMPLE_FUNNEL
    }
    assert (clean / "a.txt.b.parquet" / "_SUCCESS").exists()
    assert spark.read.parquet(str(clean / "a.txt.b.parquet")).schema == FILE_SCHEMA
    assert read_stored_ids(spark, clean) == {"a.txt.b.txt": SAMPLE_KEPT_IDS}

    original_mtimes = get_modification_times(clean)
    assert clean_file(spark, str(raw / "a.txt.b.txt"), str(clean)) == {}
    assert get_modification_times(clean) == original_mtimes


def test_directory_is_not_treated_as_success_marker(spark, raw, clean):
    write_text_files(raw, {"a.txt": ONE_ROW})
    write_text_files(clean, {"a.parquet/_SUCCESS/leftover": []})
    clean_file(spark, str(raw / "a.txt"), str(clean))
    assert read_stored_ids(spark, clean) == {"a.txt": [42]}


@pytest.mark.parametrize("lines", [[], [HEADER]])
def test_empty_file_completes_with_zero_counts(spark, raw, clean, lines):
    write_text_files(raw, {"a.txt": lines})
    assert clean_file(spark, str(raw / "a.txt"), str(clean)) == {"a.txt": EMPTY_FUNNEL}
    assert read_stored_ids(spark, clean) == {"a.txt": []}


def test_rejects_invalid_inputs_before_writing(spark, raw, clean):
    write_text_files(raw, {"a.csv": ONE_ROW})
    with pytest.raises(ValueError):
        clean_file(spark, str(raw / "a.csv"), str(clean))
    with pytest.raises(FileNotFoundError):
        clean_folder(spark, str(raw / "missing"), str(clean))
    with pytest.raises(FileNotFoundError):
        clean_folder(spark, str(raw), str(clean), only=["missing.txt"])
    assert not clean.exists()


@pytest.mark.parametrize("wave_bytes", [1_000, 10**9])
def test_clean_folder_matches_per_file_results(spark, raw, clean, wave_bytes):
    files = {
        "a.txt": SAMPLE_LINES,
        "b [50%].txt": SAMPLE_LINES,
        "empty.txt": [],
        "header.txt": [HEADER],
    }
    write_text_files(raw, files | {"a.txt.bak": ONE_ROW})
    funnels = clean_folder(spark, str(raw), str(clean), wave_bytes=wave_bytes)
    assert funnels == dict(
        zip(files, [SAMPLE_FUNNEL, SAMPLE_FUNNEL, EMPTY_FUNNEL, EMPTY_FUNNEL])
    )
    assert read_stored_ids(spark, clean) == dict(
        zip(files, [SAMPLE_KEPT_IDS, SAMPLE_KEPT_IDS, [], []])
    )
    manifest_df = (
        CleanedStore(spark, str(clean))
        .manifest()
        .filter("run_seconds > 0 AND completed_at IS NOT NULL")
    )
    assert_same_rows(
        manifest_df.select("source_file", *SAMPLE_FUNNEL),
        [(n, *f.values()) for n, f in funnels.items()],
    )
    assert not list(clean.glob("_staging*"))


@pytest.mark.parametrize("job", ["file by file", "folder", "watch"])
def test_stored_row_count_matches_audit_including_hidden_files(
    spark, tmp_path, raw, clean, job
):
    files = {"_a.txt": SAMPLE_LINES, ".a.txt": SAMPLE_LINES, "a.txt": ONE_ROW}
    for name, lines in files.items():
        write_text_files(raw, {name: lines})
        if job == "file by file":
            clean_file(spark, str(raw / name), str(clean))
        elif job == "watch":
            watch_folder(spark, str(raw), str(clean)).awaitTermination()
    if job == "folder":
        clean_folder(spark, str(raw), str(clean))

    assert read_stored_ids(spark, clean) == {
        "_a.txt": SAMPLE_KEPT_IDS,
        ".a.txt": SAMPLE_KEPT_IDS,
        "a.txt": [42],
    }
    write_parquet(tmp_path / "tx_lines.parquet", numbered_lines(files), LINE_SCHEMA)
    assert (
        cleaning_totals(spark, str(tmp_path)).first().rows_out
        == CleanedStore(spark, str(clean)).read().count()
    )


def test_failed_overwrite_preserves_previous_output(spark, raw, clean):
    clean_folder(spark, write_text_files(raw, {"a.txt": SAMPLE_LINES}), str(clean))
    with interrupted(Draft, "write_file", after_it=True):
        clean_folder(
            spark, write_text_files(raw, {"a.txt": ONE_ROW}), str(clean), replace=True
        )
    assert read_stored_ids(spark, clean) == {"a.txt": SAMPLE_KEPT_IDS}


def test_data_versions_are_immutable(spark, raw, clean):
    store = CleanedStore(spark, str(clean))
    versions = []
    for files in (
        {"a.txt": SAMPLE_LINES, "_b.txt": ONE_ROW},
        {"a.txt": ONE_ROW},
        {"_b.txt": []},
    ):
        clean_folder(
            spark, write_text_files(raw, files), str(clean), only=files, replace=True
        )
        versions.append(store.save_version())
    counts = [
        dict(collect_rows(store.read_version(version).groupBy("source_file").count()))
        for version in versions
    ]
    assert counts == [
        {"a.txt": 7, "_b.txt": 1},
        {"a.txt": 1, "_b.txt": 1},
        {"a.txt": 1},
    ]


def test_run_report_includes_sizes_and_detects_missing_data(spark, raw, clean):
    write_text_files(
        raw, {"a.txt": SAMPLE_LINES, "b.txt": ONE_ROW, "header.txt": [HEADER]}
    )
    clean_folder(spark, str(raw), str(clean))
    store = CleanedStore(spark, str(clean))

    def get_sizes(stem):
        part_files = (clean / f"{stem}.parquet").glob("part-*")
        return (raw / f"{stem}.txt").stat().st_size, sum(
            part.stat().st_size for part in part_files
        )

    report_df = build_run_report(store.manifest(), store.read(["a.txt", "header.txt"]))
    assert_same_rows(
        report_df.select(
            "source_file", "text_bytes", "parquet_bytes", "rows_stored", "is_intact"
        ),
        [
            ("a.txt", *get_sizes("a"), 7, True),
            ("b.txt", *get_sizes("b"), 0, False),
            ("header.txt", *get_sizes("header"), 0, True),
        ],
    )


def test_interrupted_run_preserves_completed_batches(spark, raw, clean):
    write_text_files(raw, {f"{i}.txt": SAMPLE_LINES for i in range(5)})
    with interrupted(CleanedStore, "mark_complete", after_it=True):
        clean_folder(spark, str(raw), str(clean), wave_bytes=1, waves_at_once=1)
    completed_files = read_stored_ids(spark, clean).keys()
    assert "0.txt" in completed_files and "4.txt" not in completed_files
    assert (
        not clean_folder(
            spark, str(raw), str(clean), wave_bytes=1, waves_at_once=4
        ).keys()
        & completed_files
    )
    assert list(read_stored_ids(spark, clean).values()) == [SAMPLE_KEPT_IDS] * 5


def test_run_interrupted_before_success_markers_commits_nothing(spark, raw, clean):
    write_text_files(raw, {"a.txt": SAMPLE_LINES})
    with interrupted(CleanedStore, "mark_complete"):
        clean_folder(spark, str(raw), str(clean))
    assert read_stored_ids(spark, clean) == {}
    clean_folder(spark, str(raw), str(clean))
    assert read_stored_ids(spark, clean) == {"a.txt": SAMPLE_KEPT_IDS}


def test_resume_skips_completed_outputs_and_overwrites_partial_outputs(
    spark, tmp_path, raw, clean
):
    write_text_files(
        raw,
        {"done.txt": SAMPLE_LINES, "half.txt": SAMPLE_LINES, "unlisted.txt": ONE_ROW},
    )
    # These stubs are not valid Parquet files, so any attempt to read one would fail.
    stub_files = [
        "done.parquet/part-0.parquet",
        "half.parquet/part-0.parquet",
        "half.parquet/_temporary/_SUCCESS",
    ]
    write_text_files(
        clean, dict.fromkeys([*stub_files, "done.parquet/_SUCCESS"], ["junk"])
    )
    paths = [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and path.name != "unlisted.txt"
    ]
    objects = [
        {
            "object_path": str(p.relative_to(tmp_path)),
            "size_bytes": 1,
            "modified_at": START,
        }
        for p in paths
    ]
    listing_df = create_local_dataframe(spark, objects, LISTING_SCHEMA)
    completed_mtimes = get_modification_times(clean / "done.parquet")

    assert_same_rows(
        resume_from_listing(spark, listing_df, str(tmp_path)),
        [
            ("done.txt", "clean/done.parquet", "skipped", None, None),
            ("half.txt", "clean/half.parquet", "cleaned", 17, 7),
        ],
    )
    assert get_modification_times(clean / "done.parquet") == completed_mtimes
    assert spark.read.parquet(str(clean / "half.parquet")).count() == 7
    assert_same_rows(
        resume_from_listing(spark, listing_df, str(tmp_path)).select("status"),
        [("skipped",)] * 2,
    )


def test_redelivery_overwrites_only_resent_files(spark, tmp_path, raw, clean):
    write_text_files(
        raw,
        dict.fromkeys(
            ["corrected.txt", "untouched.txt", "withdrawn.txt"], SAMPLE_LINES
        ),
    )
    resent_dir = write_text_files(
        tmp_path / "resent",
        {"corrected.txt": ONE_ROW, "new.txt": ONE_ROW, "withdrawn.txt": []},
    )
    clean_folder(spark, str(raw), str(clean), delivery=1)
    original_mtimes = get_modification_times(clean / "untouched.parquet")

    with interrupted(CleanedStore, "mark_complete"):
        clean_folder(spark, resent_dir, str(clean), replace=True, delivery=2)
    clean_folder(spark, resent_dir, str(clean), replace=True, delivery=2)

    store = CleanedStore(spark, str(clean))
    expected = [("corrected.txt", 2, 1), ("new.txt", 2, 1), ("untouched.txt", 1, 7)]
    assert_same_rows(store.read().groupBy("source_file", "delivery").count(), expected)
    assert get_modification_times(clean / "untouched.parquet") == original_mtimes
    rows_in = dict(collect_rows(store.manifest().select("source_file", "rows_in")))
    assert rows_in == {
        "corrected.txt": 1,
        "new.txt": 1,
        "untouched.txt": 17,
        "withdrawn.txt": 0,
    }


def test_watch_folder_cleans_each_file_exactly_once_across_restarts(spark, raw, clean):
    def process_available_files():
        watch_folder(spark, str(raw), str(clean)).awaitTermination()

    write_text_files(
        raw, {"z.txt": SAMPLE_LINES, "z.TXT": ONE_ROW, "header.txt": [HEADER]}
    )
    with interrupted(CleanedStore, "mark_complete", after_it=True):
        process_available_files()
    output_mtimes = get_modification_times(clean / "z.parquet")
    write_text_files(raw, {"a.txt": SAMPLE_LINES})
    process_available_files()
    manifest_mtimes = get_modification_times(clean / "_manifest")
    process_available_files()

    assert read_stored_ids(spark, clean) == {
        "a.txt": SAMPLE_KEPT_IDS,
        "header.txt": [],
        "z.txt": SAMPLE_KEPT_IDS,
    }
    assert get_modification_times(clean / "z.parquet") == output_mtimes
    assert get_modification_times(clean / "_manifest") == manifest_mtimes
    assert spark.read.json(str(clean / "_manifest" / "*.json")).count() == 3


@pytest.mark.parametrize(
    ("files", "files_per_batch"),
    [
        ({"a.txt": SAMPLE_LINES, "b [1].txt": SAMPLE_LINES}, None),
        ({"a.txt/part-0": SAMPLE_LINES[:2], "a.txt/part-1": SAMPLE_LINES[2:]}, 1),
    ],
    ids=["glob characters in a name", "parts in different batches"],
)
def test_watch_folder_counts_entire_file_exactly_once(
    spark, raw, clean, files, files_per_batch
):
    watch_folder(
        spark, write_text_files(raw, files), str(clean), files_per_batch=files_per_batch
    ).awaitTermination()
    counts_df = CleanedStore(spark, str(clean)).manifest().select(*SAMPLE_FUNNEL)
    assert set(collect_rows(counts_df)) == {tuple(SAMPLE_FUNNEL.values())}


def test_quality_profile_writes_tables_and_includes_empty_files(spark, tmp_path, raw):
    extra_lines = [
        "8,2019-08-23 01:00:00,3,,1.5,70233,0,1,2",
        "20,2019-08-21 01:00:00,3,,1.5,0,0,0,0",
        *["21,,3,,1"] * 2,
    ]
    write_text_files(raw, {"a.txt": SAMPLE_LINES + extra_lines, "empty.txt": []})
    summary_df = run_quality_profile(spark, str(raw), str(tmp_path / "report"))

    min_time, max_time = (START.replace(2019, 8, day, 1) for day in (21, 23))
    assert_same_rows(
        summary_df,
        [
            ("a.txt", 21, 18, 16, 12, 8, min_time, max_time, 1, 0),
            ("empty.txt", 0, 0, 0, 0, 0, None, None, 0, None),
        ],
    )

    def read_report_table(name):
        return spark.read.parquet(str(tmp_path / "report" / name))

    assert read_report_table("preview").count() == 15
    id_profile_df = read_report_table("column_profile").filter("column_name = 'tx_id'")
    assert_same_rows(
        id_profile_df.select("n_values", "min_value", "max_value"), [(21, 0.0, 21.0)]
    )
    label_counts_df = read_report_table("value_frequencies").filter(
        "column_name = 'tx_is_fraud' AND place = 1"
    )
    assert_same_rows(
        label_counts_df.select("side", "int_value", "n_rows"),
        [("most", 0, 4), ("least", None, 1)],
    )
