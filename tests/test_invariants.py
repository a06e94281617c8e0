"""Whole-model invariants and plan checks on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorebook.operators import documents as D
from scorebook.operators import model as M
from scorebook.operators import wide as W
from scorebook.sources import tables as T


@pytest.fixture(scope="module")
def built(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, teams, venues = T.documents(spark, folder), T.team_lookup(spark, folder), T.venue_lookup(spark, folder)
    wide = W.wide_table(docs, teams, venues).checkpoint(eager=True)
    tables = M.star_schema(wide, W.match_attributes(W.has_deliveries(docs), teams, venues))
    return docs, teams, venues, wide, tables


def test_one_row_per_delivery_everywhere(built):
    docs, _, _, wide, tables = built
    n = D.deliveries(docs).count()
    assert wide.count() == n == tables["fact_deliveries"].count()
    ids = wide.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first()
    assert tuple(ids) == (1, n, n)


def test_runs_are_conserved(built):
    docs, _, _, wide, tables = built
    total = D.deliveries(docs).agg(F.sum("total_runs")).first()[0]
    assert wide.agg(F.sum("runs")).first()[0] == total == tables["fact_deliveries"].agg(F.sum("runs")).first()[0]


def test_every_fact_key_resolves(built):
    *_, tables = built
    fact = tables["fact_deliveries"]
    for key in M.FACT_KEYS:
        dim = {
            "inning_sk": "dim_innings", "match_sk": "dim_match_info", "batting_order_sk": "dim_batting_order",
            "wicket_type_sk": "dim_wicket_type",
        }.get(key, f"dim_{key[:-3]}")
        assert fact.join(tables[dim], key, "left_anti").count() == 0, key


def test_numbers_do_not_depend_on_partitioning(spark, built):
    docs, *_ = built
    a = W.delivery_numbering(docs, partitions=3)
    b = W.delivery_numbering(docs, partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_wide_plan_has_no_python_and_no_window_over_deliveries(built, capsys):
    docs, teams, venues, *_ = built
    capsys.readouterr()
    W.wide_table(docs, teams, venues).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Generate" in plan
    assert "EvalPython" not in plan and "Window" not in plan


def test_legacy_numbering_matches_duckdb(built, data_dir):
    from scorebook.operators import duckdb_sql as Q
    from tests.compare import assert_same_rows

    docs, teams, venues, *_ = built
    legacy = W.wide_table(docs, teams, venues, compat=True)
    assert_same_rows(legacy, f"{data_dir}/sf0.001", Q.LEGACY_DELIVERY_NUMBERING_SQL)
