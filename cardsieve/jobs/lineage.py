"""Model lineage: track the data each model was trained on and whether it has changed since."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from cardsieve.functions.rules import is_finite, is_fraud, is_labelled
from cardsieve.jobs.import_files import to_loaded_schema
from cardsieve.models.classifier import DEFAULT_MODEL_CONFIG, ModelConfig, train
from cardsieve.models.features import with_features
from cardsieve.models.registry import ModelRegistry
from cardsieve.operators.decisions import with_label_weights
from cardsieve.sources.cleaned_store import CleanedStore, DataVersion
from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import create_local_dataframe

_FILE_COLUMNS = (
    "data_version int, source_file string, model_version string, delivery int"
)
_METRIC_COLUMNS = (
    "n_training long, n_fraud long, total_amount double, is_current boolean"
)


def _select_training_rows(cleaned_df: DataFrame) -> DataFrame:
    return to_loaded_schema(
        cleaned_df.filter(
            col("tx_datetime").isNotNull() & is_finite(col("tx_amount")) & is_labelled()
        )
    )


def train_on_store(
    store: CleanedStore,
    registry: ModelRegistry,
    config: ModelConfig = DEFAULT_MODEL_CONFIG,
) -> str:
    """Snapshot the store as a data version, train a model on it and return the model version.

    Training uses every row with a timestamp, a finite amount and a label. The model is saved with a reference
    to the data version but is not released.
    """
    data_version = store.save_version()
    with scratch_scope(store.spark):
        training_df = materialize(
            _select_training_rows(store.read_version(data_version)), "training-rows"
        )
        classifier = train(
            with_label_weights(with_features(training_df, confirmed=training_df)),
            config,
        )
    return registry.save(classifier, f"data-{data_version.number}", data_version)


def trace_model_lineage(registry: ModelRegistry) -> DataFrame:
    """Recompute training row metrics per source file for each model that references a data version.

    ``is_current`` is true if the store still has exactly the same training rows for the file. Rows are compared
    only for files that have been reprocessed since training.
    """
    data_versions = {
        version: registry.data_of(version) for version in registry.versions()
    }
    empty_df = create_local_dataframe(
        registry.root.spark,
        [],
        StructType.fromDDL(f"{_FILE_COLUMNS}, {_METRIC_COLUMNS}"),
    )
    lineage_dfs = [
        _trace_model_files(
            CleanedStore(empty_df.sparkSession, data_version.root),
            model_version,
            data_version,
        )
        for model_version, data_version in data_versions.items()
        if data_version
    ]
    return reduce(DataFrame.unionByName, lineage_dfs, empty_df)


def _trace_model_files(
    store: CleanedStore, model_version: str, data_version: DataVersion
) -> DataFrame:
    version_fields = {
        "data_version": data_version.number,
        "model_version": model_version,
    }
    records = [
        {**version_fields, "source_file": name, "delivery": origin["delivery"]}
        for name, origin in data_version.files.items()
    ]
    metrics_df = (
        _select_training_rows(store.read_version(data_version))
        .groupBy("source_file")
        .agg(
            count("*").alias("n_training"),
            count_if(is_fraud()).alias("n_fraud"),
            F.sum("tx_amount").alias("total_amount"),
        )
    )
    current_files = store.origins()
    replaced_files = {
        name: origin
        for name, origin in data_version.files.items()
        if current_files.get(name) != origin
    }
    combined_df = store.read_version(
        DataVersion(data_version.root, data_version.number, replaced_files)
    ).unionByName(store.read(replaced_files.keys() & current_files.keys()))
    # Each output is deduplicated, so a row present in both versions appears exactly twice.
    training_df = _select_training_rows(combined_df)
    changed_files_df = (
        training_df.groupBy(training_df.columns)
        .count()
        .filter(col("count") == 1)
        .select("source_file")
        .distinct()
    )
    return (
        create_local_dataframe(store.spark, records, StructType.fromDDL(_FILE_COLUMNS))
        .join(metrics_df, "source_file", "left")
        .join(
            changed_files_df.withColumn("is_current", lit(False)), "source_file", "left"
        )
        .fillna(
            {"n_training": 0, "n_fraud": 0, "total_amount": 0.0, "is_current": True}
        )
    )
