"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if none match."""
    return total(when(condition, col(value_col)))


def fraction_if(condition: Column) -> Column:
    """Return the fraction of rows in a group that match ``condition``."""
    return count_if(condition) / count("*")


def fraction_of_total(count_col: str) -> Column:
    """Return each row's fraction of the column total. Uses a single partition, so for small summaries only."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy())
