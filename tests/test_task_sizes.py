"""Verify that reports on large feeds scale their partition count with input size without changing results."""

import re

import pytest

from dunlin import statements
from dunlin.catalog import get_named_queries
from dunlin.operators.sizing import TASK_BYTES
from dunlin.sources.files import input_bytes
from dunlin.sources.raw import RawInputs
from tests.support import assert_matches_sql, connect, explain_plan


@pytest.fixture
def sized_shuffles(spark, messy_dir, configure):
    """Verify a query's result with one feed treated as large, and return the keys of its explicitly sized shuffles."""

    def run_query(query_name: str, feed: str) -> set[tuple[str, ...]]:
        bytes_per_task = input_bytes(RawInputs(spark, messy_dir)[feed]) // (
            2 * spark.sparkContext.defaultParallelism
        )
        configure(
            {TASK_BYTES: bytes_per_task, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
        result = get_named_queries()[query_name](spark, messy_dir)
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*)\), REPARTITION_BY_NUM",
            explain_plan(result),
        )
        assert_matches_sql(
            result, connect(messy_dir), statements.build_standalone_sql(query_name)
        )
        return {tuple(re.findall(r"(\w+)#", keys)) for keys in shuffles}

    return run_query


def test_repeated_keys(sized_shuffles):
    assert ("cod_cuenta", "nro_documento", "archivo") in sized_shuffles(
        "repeated_keys", "tran_deuda_raw"
    )


def test_contact_load_summary(sized_shuffles):
    assert ("cod_luna",) in sized_shuffles("contact_load_summary", "contactos_bot")


def test_contact_daily_metrics(sized_shuffles):
    assert {("cod_luna",), ("cod_luna", "fecha_gestion")} <= sized_shuffles(
        "contact_daily_metrics", "contactos_bot"
    )


def test_portfolio_daily_coverage(sized_shuffles):
    assert ("cod_luna",) in sized_shuffles("portfolio_daily_coverage", "contactos_bot")
