"""Contextual features for fraud analysis: recent payment history and the customer-terminal graph."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.rules import is_valid
from cardsieve.operators import graph, history, terminals
from cardsieve.operators.cleaning import clean, get_canonical_payments
from cardsieve.schema import LABEL_COLUMNS
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import read_transactions


def _materialize_settled_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return materialize(
        get_canonical_payments(read_transactions(spark, data_dir)).select(*columns),
        "settled",
    )


def customer_spending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's payment count and mean amount over the 1, 7 and 30 days before each canonical payment."""
    payments = _materialize_settled_payments(
        spark, data_dir, "tx_id", "customer_id", "tx_datetime", "tx_amount"
    )
    return history.with_customer_history(payments).drop("tx_datetime", "tx_amount")


def terminal_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terminal's payment count and fraud rate over the 7 and 30 days before each canonical payment."""
    payments = _materialize_settled_payments(
        spark, data_dir, "tx_id", "terminal_id", "tx_datetime", "tx_is_fraud"
    )
    return history.with_terminal_history(payments).drop("tx_datetime", "tx_is_fraud")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by fraud at shared terminals, so each can be investigated as one case."""
    return graph.find_fraud_rings(read_transactions(spark, data_dir).filter(is_valid()))


def spread_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer and terminal by combining its own fraud rate with risk propagated from its graph neighbors."""
    return graph.propagate_risk(clean(read_transactions(spark, data_dir)))


def exposed_customers(
    spark: SparkSession, data_dir: str, gap_hours: int = 168
) -> DataFrame:
    """Return each terminal's compromise periods and the customers whose cards were used there during each period."""
    columns = (
        "tx_id",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        *LABEL_COLUMNS,
    )
    return terminals.find_exposed_customers(
        _materialize_settled_payments(spark, data_dir, *columns), gap_hours
    )
