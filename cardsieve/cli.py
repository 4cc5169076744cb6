"""Command-line interface. Paths may be local or any URI that Spark supports (``hdfs://``, ``s3a://``)."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardsieve.functions.slices import PERIODS
from cardsieve.jobs import (
    clean_files,
    import_files,
    lineage,
    quality_study,
    score_files,
    training,
)
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators import audit
from cardsieve.operators.parsing import count_line_kinds
from cardsieve.plans import (
    cleaning,
    context,
    estimates,
    files,
    models,
    quality,
    service,
)
from cardsieve.session import build_session
from cardsieve.sources.cleaned_store import CleanedStore
from cardsieve.sources.feeds import transaction_feed, verdict_feed
from cardsieve.sources.scratch import scratch_scope
from cardsieve.sources.snapshots import SnapshotTable
from cardsieve.sources.tables import (
    read_listing,
    read_transactions,
    save_table,
    write_table,
)
from cardsieve.streaming import (
    burst_alerts,
    decision_monitor,
    intake,
    load_monitor,
    publishing,
    scoring,
)
from cardsieve.streaming.service import AntifraudService

Arguments = argparse.Namespace

PIPELINES: dict[str, Callable[..., DataFrame]] = {
    name: pipeline
    for module in (files, cleaning, quality, estimates, service, context, models)
    for name, pipeline in vars(module).items()
    if inspect.isfunction(pipeline)
    and pipeline.__module__ == module.__name__
    and not name.startswith("_")
}

_OPTION_PARSERS = {int: int, float: float, dt.date: dt.date.fromisoformat}


def _clean_file(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean one text file and write it as Parquet, unless its output is already complete."""
    funnels = clean_files.clean_file(spark, args.input_file, args.output_root)
    return _build_sorted_stage_report(clean_files.build_funnel_table(spark, funnels))


def _clean_folder(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the text files in a folder, skipping those whose output is already complete."""
    options = {
        "replace": args.replace,
        "delivery": args.delivery,
        "waves_at_once": args.jobs,
    }
    funnels = clean_files.clean_folder(
        spark, args.input_folder, args.output_root, **options
    )
    return _build_sorted_stage_report(clean_files.build_funnel_table(spark, funnels))


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Resume an interrupted run using the object store listing in the data folder."""
    return clean_files.resume_from_listing(
        spark, read_listing(spark, args.data_dir), args.store_root
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the recorded per-stage row counts for every file in a cleaned store."""
    manifest_df = CleanedStore(spark, args.output_root).manifest()
    return (
        audit.grand_totals(manifest_df)
        if args.totals
        else _build_sorted_stage_report(manifest_df)
    )


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show each cleaned file's row counts, sizes and processing time, and check output integrity."""
    store = CleanedStore(spark, args.output_root)
    return audit.build_run_report(store.manifest(), store.read()).orderBy("source_file")


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show parsed, uncleaned rows from the text files in a folder."""
    return import_files.read_transaction_folder(spark, args.input_folder, args.only)


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Import a folder of text files into the tables that the pipelines read."""
    if args.resent:
        return count_line_kinds(
            import_files.archive_lines(
                spark, args.input_folder, args.data_dir, "resent_lines"
            )
        )
    import_files.load_transactions(spark, args.input_folder, args.data_dir)
    return count_line_kinds(
        import_files.archive_lines(spark, args.input_folder, args.data_dir)
    )


def _research_copy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the transactions to another data folder with pseudonymized customer IDs."""
    return save_table(
        cleaning.research_copy(spark, args.data_dir, args.vault),
        f"{args.research_dir}/card_tx.parquet",
    )


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Profile the text files in a folder and evaluate the cleaning rules against them."""
    return quality_study.run_quality_profile(spark, args.input_folder, args.report_root)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named pipeline on the Parquet tables in a data folder."""
    pipeline = PIPELINES[args.plan]
    options = dict(_parse_pipeline_option(pipeline, setting) for setting in args.set)
    if "output" in inspect.signature(pipeline).parameters:
        return pipeline(spark, args.data_dir, output=args.output, **options)
    result_df = pipeline(spark, args.data_dir, **options)
    return write_table(result_df, args.output) if args.output else result_df


def _watch(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a folder and clean each new text file exactly once."""
    return intake.watch_folder(
        spark,
        args.input_folder,
        args.output_root,
        every=args.every,
        files_per_batch=args.files_per_batch,
    )


def _clean_feed(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Validate, deduplicate and store the transactions from a feed."""
    return intake.clean_feed(
        _read_transaction_stream(spark, args),
        args.root,
        every=args.every,
        period=args.period,
    )


def _score_feed(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Score incoming transactions with the scorecard in effect."""
    stream_df = _read_transaction_stream(spark, args)
    return scoring.score_feed(
        stream_df, args.scorecards, args.root, every=args.every, period=args.period
    )


def _alert_bursts(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain a table of bursts: payments made by one customer in quick succession."""
    return burst_alerts.alert_on_bursts(
        _read_transaction_stream(spark, args),
        args.root,
        every=args.every,
        period=args.period,
    )


def _monitor_load(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain a table of hourly mean and peak transaction rates."""
    return load_monitor.monitor_load(
        _read_transaction_stream(spark, args),
        args.root,
        every=args.every,
        period=args.period,
    )


def _monitor_decisions(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain daily misclassification counts from the transaction and verdict feeds."""
    streams = _read_transaction_stream(spark, args), verdict_feed(
        spark, args.verdict_feed, args.files_per_batch
    )
    return decision_monitor.monitor_decisions(
        *streams, args.root, every=args.every, period=args.period
    )


def _publish_verdicts(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain a table of the latest verdict for each payment."""
    stream_df = verdict_feed(spark, args.verdict_feed, args.files_per_batch)
    return publishing.publish_verdicts(stream_df, args.root, every=args.every)


def _serve(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Store incoming transactions and score them with the released classifier."""
    antifraud_service = AntifraudService(
        spark, args.root, ModelRegistry(spark, args.registry), args.period
    )
    return antifraud_service.start(_read_transaction_stream(spark, args), args.every)


def _retrain(spark: SparkSession, args: Arguments) -> str:
    """Retrain on the service's stored transactions before a cutoff date and release the model."""
    registry = ModelRegistry(spark, args.registry)
    transactions_df = AntifraudService(spark, args.root, registry).transactions.read()
    return training.retrain_and_release(transactions_df, args.cutoff, registry)


def _score_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean and score newly delivered text files, then show monthly F1 and business limit checks."""
    history_df = read_transactions(spark, args.data_dir)
    registry = ModelRegistry(spark, args.registry)
    scoring_run = score_files.score_new_files(
        args.input_folder, history_df, registry, args.output_root
    )
    return scoring_run.report.orderBy("tx_month")


def _train_on_store(spark: SparkSession, args: Arguments) -> str:
    """Snapshot a cleaned store as a data version, then train and save a classifier on it."""
    return lineage.train_on_store(
        CleanedStore(spark, args.output_root), ModelRegistry(spark, args.registry)
    )


def _trace(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the files each classifier was trained on and which of them have changed since."""
    return lineage.trace_model_lineage(ModelRegistry(spark, args.registry)).orderBy(
        "model_version", "source_file"
    )


def _latency(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report response latency from the service log."""
    return AntifraudService(
        spark, args.root, ModelRegistry(spark, args.registry)
    ).report_latency()


def _release(spark: SparkSession, args: Arguments) -> str:
    """Release the given model version, if any, then list the registered versions."""
    registry = ModelRegistry(spark, args.registry)
    if args.version:
        registry.release(args.version)
    released = registry.released_version()
    return "\n".join(
        f"{version} (released)" if version == released else version
        for version in registry.versions()
    )


def _superseded(spark: SparkSession, args: Arguments) -> str:
    """List the folders of a table that its current snapshot no longer references."""
    return "\n".join(SnapshotTable(spark, args.table, StructType()).superseded_paths())


def _parse_pipeline_option(pipeline: Callable, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    options = _get_pipeline_options(pipeline)
    if name not in options:
        raise SystemExit(
            f"{pipeline.__name__} has no option {name}; it has: {', '.join(options) or 'none'}"
        )
    return name, _OPTION_PARSERS[type(options[name])](raw_value)


def _get_pipeline_options(pipeline: Callable) -> dict[str, object]:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(pipeline).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if type(default) in _OPTION_PARSERS
    }


def _format_pipeline_catalog() -> str:
    lines = ["plans and their options:"]
    for name, pipeline in PIPELINES.items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in _get_pipeline_options(pipeline).items()
        )
        lines += [f"  {name}{options}", f"      {_get_docstring_summary(pipeline)}"]
    return "\n".join(lines)


def _read_transaction_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return transaction_feed(spark, args.transaction_feed, args.files_per_batch)


def _build_sorted_stage_report(funnels_df: DataFrame) -> DataFrame:
    return audit.build_stage_report(funnels_df).orderBy("source_file", "stage_no")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Clean, audit and score card transactions."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=200,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, **parser_kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            **parser_kwargs,
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_streaming_command(
        name: str, handler: Callable, *path_args: str, time_partitioned: bool = True
    ) -> None:
        subparser = add_command(name, handler, *path_args)
        subparser.add_argument(
            "--every",
            help='time between batches ("30 seconds"); default: catch up and stop',
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most new files to take into one batch"
        )
        if time_partitioned:
            subparser.add_argument(
                "--period",
                choices=PERIODS,
                default="day",
                help="how the tables are sliced",
            )

    add_command("clean-file", _clean_file, "input_file", "output_root")
    folder_parser = add_command(
        "clean-folder", _clean_folder, "input_folder", "output_root"
    )
    folder_parser.add_argument(
        "--replace",
        action="store_true",
        help="the files were delivered again: replace outputs",
    )
    folder_parser.add_argument(
        "--delivery", type=int, help="a number to store with every row"
    )
    folder_parser.add_argument(
        "--jobs",
        type=int,
        help="Spark jobs to run side by side; default: by the cluster's cores",
    )
    add_command("resume", _resume, "data_dir", "store_root")
    add_command("audit", _audit, "output_root").add_argument(
        "--totals", action="store_true", help="one row for all files"
    )
    add_command("report", _report, "output_root")
    add_command("preview", _preview, "input_folder").add_argument(
        "--only", nargs="+", metavar="NAME", help="which files"
    )
    add_command("study", _study, "input_folder", "report_root")
    import_parser = add_command("import", _import, "input_folder", "data_dir")
    import_parser.add_argument(
        "--resent", action="store_true", help="archive the files as a later delivery"
    )
    add_command("research-copy", _research_copy, "data_dir", "vault", "research_dir")

    run_parser = add_command(
        "run",
        _run,
        epilog=_format_pipeline_catalog(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("plan", choices=PIPELINES, metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output", help="where to write the result")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change an option of the plan",
    )

    add_streaming_command(
        "watch", _watch, "input_folder", "output_root", time_partitioned=False
    )
    add_streaming_command("clean-feed", _clean_feed, "transaction_feed", "root")
    add_streaming_command(
        "score-feed", _score_feed, "transaction_feed", "scorecards", "root"
    )
    add_streaming_command("alert-bursts", _alert_bursts, "transaction_feed", "root")
    add_streaming_command("monitor-load", _monitor_load, "transaction_feed", "root")
    add_streaming_command(
        "monitor-decisions",
        _monitor_decisions,
        "transaction_feed",
        "verdict_feed",
        "root",
    )
    add_streaming_command(
        "publish-verdicts",
        _publish_verdicts,
        "verdict_feed",
        "root",
        time_partitioned=False,
    )
    add_streaming_command("serve", _serve, "transaction_feed", "registry", "root")
    add_command("retrain", _retrain, "root", "registry").add_argument(
        "cutoff", type=dt.date.fromisoformat
    )
    add_command("latency", _latency, "root", "registry")
    add_command(
        "score-files",
        _score_files,
        "input_folder",
        "data_dir",
        "registry",
        "output_root",
    )
    add_command("train-on-store", _train_on_store, "output_root", "registry")
    add_command("trace", _trace, "registry")
    add_command("release", _release, "registry").add_argument("version", nargs="?")
    add_command("superseded", _superseded, "table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result. Streaming queries run until they catch up or are stopped."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = args.command(spark, args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(args.show, truncate=120)
        else:
            print(result)
