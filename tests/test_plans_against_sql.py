"""Tests that every pipeline expressible in SQL matches its reference query."""

import pytest

from cardsieve.cli import PIPELINES
from cardsieve.operators import joins
from cardsieve.plans import (
    cleaning_sql,
    context_sql,
    files_sql,
    models_sql,
    quality_sql,
    service_sql,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        cleaning_sql,
        context_sql,
        files_sql,
        models_sql,
        quality_sql,
        service_sql,
    )
    for name in PIPELINES
    if hasattr(module, name.upper())
}

for_each_plan = pytest.mark.parametrize("name", STATEMENTS)


@for_each_plan
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_matches_sql(PIPELINES[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@for_each_plan
def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, as_on_a_cluster, name
):
    assert_matches_sql(
        PIPELINES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
    )


@for_each_plan
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PIPELINES[name](spark, empty_dir), STATEMENTS[name], empty_dir)


def test_matches_sql_when_duplicate_ids_exceed_broadcast_limit(
    spark, awkward_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(
        PIPELINES["tx_id_uniqueness"](spark, awkward_dir),
        STATEMENTS["tx_id_uniqueness"],
        awkward_dir,
    )


def test_only_estimate_and_model_pipelines_lack_reference_sql():
    modules = {
        PIPELINES[name].__module__ for name in PIPELINES.keys() - STATEMENTS.keys()
    }
    assert modules == {"cardsieve.plans.estimates", "cardsieve.plans.models"}
