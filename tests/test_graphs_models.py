"""Iterative graph jobs against brute force, and models against their baselines."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D
from scorebook.operators import graphs as G
from scorebook.operators import learning as ML
from scorebook.operators import reports as R
from scorebook.sources import tables as T


def test_pagerank_matches_power_iteration(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, teams = T.documents(spark, folder), T.team_lookup(spark, folder)
    edges = [tuple(r) for r in G.defeat_edges(docs, teams).collect()]
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[ix[d], ix[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row.team: row.rank for row in G.team_pagerank(docs, teams).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - r[ix[k]]) for k in names) < 1e-8


def test_components_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = T.documents(spark, folder)
    edges = [tuple(r) for r in G.player_edges(docs).collect()]
    nodes = [r.node for r in G.player_nodes(docs).collect()]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.person_id: (r.component, r.size) for r in G.player_components(docs).collect()}
    assert got == want


@pytest.fixture(scope="module")
def sf001(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return folder, T.documents(spark, folder), T.team_lookup(spark, folder), T.venue_lookup(spark, folder)


def test_win_probability_beats_the_base_rate(sf001):
    folder, docs, teams, venues = sf001
    p = ML.win_probability_model(docs, teams, venues)
    res = R.match_results_base(docs, teams).where(
        "team_01 is not null and team_02 is not null and team_01 <> team_02 and winner in (team_01, team_02)"
        " and start_date is not null"
    ).withColumn("y", (F.col("winner") == F.col("team_01")).cast("double"))
    share = res.where("start_date < '2022-01-01'").agg(F.avg("y")).first()[0]
    scored = p.join(res, "match_id")
    assert scored.count() == p.count() == res.where("start_date >= '2022-01-01'").count()
    pr = F.least(F.greatest(F.col("p_team_01_win"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = scored.agg(F.avg(-(F.col("y") * F.log(pr) + (1 - F.col("y")) * F.log(1 - pr)))).first()[0]
    base = scored.agg(F.avg(-(F.col("y") * math.log(share) + (1 - F.col("y")) * math.log(1 - share)))).first()[0]
    assert loss < base


def test_wicket_risk_ranks_wickets_above_other_balls(sf001):
    folder, docs, teams, _ = sf001
    p = ML.wicket_risk_model(docs, teams)
    outs = F.size(F.filter(F.coalesce("wickets", F.array()), lambda w: C.is_dismissal(w["kind"])))
    truth = D.deliveries(docs, innings_carry=()).select(
        "match_id", "inning_num", "innings_row_id", (outs > 0).cast("double").alias("label")
    )
    scored = p.join(truth, ["match_id", "inning_num", "innings_row_id"])
    assert scored.where("p_wicket < 0 or p_wicket > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_wicket", labelCol="label").evaluate(scored)
    assert auc >= 0.55


def test_first_innings_forecast_beats_the_training_mean(sf001):
    folder, docs, _, _ = sf001
    p = ML.first_innings_forecast(docs)
    first = F.get(F.col("innings"), 0)
    label = R._sum(R.document_deliveries(F.array(first)), lambda d: d["runs"]["total"])
    late = F.exists(F.coalesce(first["overs"], F.array()), lambda o: (o["over"] >= 10) & (F.size(o["deliveries"]) > 0))
    m = docs.where(F.col("info.match_type").isin("T20", "IT20") & late).select(
        "match_id", C.as_date(F.get(F.col("info.dates"), 0)).alias("d"), label.alias("y")
    ).where("d is not null")
    mean = m.where("d < '2022-01-01'").agg(F.avg("y")).first()[0]
    scored = p.join(m, "match_id")
    assert scored.count() == m.where("d >= '2022-01-01'").count()
    mae = scored.agg(F.avg(F.abs(F.col("predicted_runs") - F.col("y")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(mean) - F.col("y")))).first()[0]
    assert mae < base


def test_role_clusters_cover_every_player(sf001):
    folder, docs, _, _ = sf001
    out = ML.player_role_clusters(docs)
    assert out.where("role is null").count() == 0
    assert out.count() == out.select("person_id").distinct().count()
