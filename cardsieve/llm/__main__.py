"""Run one corpus job over a data folder and write its result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from cardsieve.llm import queries
from cardsieve.session import build_session
from cardsieve.sources.scratch import scratch_scope

JOBS = (
    queries.benchmark_decontamination,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.embedding_dedup,
    queries.toxicity,
    queries.language_id,
    queries.secret_scan,
    queries.sentence_pieces,
    queries.token_files,
    queries.sharding,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m cardsieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        job_params = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result")
        if "root" in job_params:
            subparser.add_argument(
                "root", help="a new folder for the files that the job writes"
            )
        if "max_bytes" in job_params:
            subparser.add_argument(
                "--max-bytes",
                type=int,
                default=queries.SHARD_BYTES,
                help="the most text per shard",
            )
        if "tokenizer_dir" in job_params:
            subparser.add_argument(
                "--tokenizer-dir",
                help="the folder of vocabulary files; default: TOKENIZER_DIR",
            )
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output = args.pop("output")
    spark = build_session()
    with scratch_scope(spark):
        job(spark, **args).write.parquet(output)


if __name__ == "__main__":
    main()
