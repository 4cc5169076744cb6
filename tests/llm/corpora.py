"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "words",
    "finding",
    "fingerprint",
    "node",
    "score",
    "ids",
    "n_bytes",
    "row",
    "a.b",
)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuwéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    """Return ``text`` with the word at ``index`` replaced by ``word``."""
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns to test for column name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    df = spark.createDataFrame(df.toArrow(), df.schema).coalesce(3)
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def make_skewed_documents(spark: SparkSession, n_rows: int) -> DataFrame:
    """Build short documents in 12 partitions, where every third row is a duplicate of the same document."""
    doc_id = when(col("id") % 3 == 0, 300).otherwise(col("id"))
    return spark.range(0, n_rows, 1, 12).select(
        doc_id.alias("doc_id"), concat(lit("text "), doc_id).alias("text")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def word_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def bitwise_majority(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def capture_python_operators(spark: SparkSession, action) -> set[str]:
    """Run ``action`` and return the names of the Python operators in the physical plans it executes."""
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    plans = [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]
    assert plans
    return set(
        re.findall(
            r"\b(?:\w+EvalPython|\w+In(?:Pandas|Arrow)|ExistingRDD)\b", " ".join(plans)
        )
    )
