import pytest

from cardsieve.llm.__main__ import JOBS, main
from tests.llm.corpora import make_documents


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_persists_output_files_and_result_table(spark, tmp_path):
    make_documents(spark, [(1, "one"), (2, "two")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "sharding",
            str(tmp_path),
            str(tmp_path / "result"),
            str(tmp_path / "files"),
            "--max-bytes",
            "3",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    assert len(list(tmp_path.glob("files/shards/shard_id=*"))) == 2
