"""Models learned from past matches with Spark ML, scored on later ones.

Features are built with DataFrame operations (windows over strictly earlier
matches, running sums over earlier deliveries); training and scoring are
Spark ML pipelines, so both run distributed. Each model trains on matches
that start before ``split`` and scores the ones from ``split`` on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D
from scorebook.operators import reports as R
from scorebook.operators.lookups import canonical
from scorebook.operators.numbering import grouped_running_sums

SPLIT = _dt.date(2022, 1, 1)


def _categorical(cols: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode ``cols`` (NULL and unseen values get their own slot)."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols],
                        handleInvalid="keep")
    return [*idx, ohe], [f"{c}_oh" for c in cols]


def _split(df: DataFrame, split: _dt.date) -> tuple[DataFrame, DataFrame]:
    d = F.col("start_date")
    return df.where(d < F.lit(split)), df.where(d >= F.lit(split))


# ---------------------------------------------------------------- match winner

def win_probability_model(docs: DataFrame, teams: DataFrame, venues: DataFrame,
                          split: _dt.date = SPLIT) -> DataFrame:
    """Probability that ``team_01`` wins, from what is known before play.

    Features: each side's smoothed win rate and number of matches over
    strictly earlier decided matches (running totals per team without the
    same day's matches), who won the toss and chose what, format, gender and
    team type.
    """
    i = F.col("info")
    base = docs.select(
        "match_id",
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        C.first_element(i["teams"]).alias("team_01"),
        F.get(i["teams"], 1).alias("team_02"),
        i["outcome"]["winner"].alias("winner"),
        i["toss"]["winner"].alias("toss_winner"),
        i["toss"]["decision"].alias("toss_decision"),
        i["match_type"].alias("match_type"),
        i["gender"].alias("gender"),
        i["team_type"].alias("team_type"),
        i["venue"].alias("venue"),
    )
    for c in ("team_01", "team_02", "winner", "toss_winner"):
        base = canonical(base, teams, c)
    m = base.where(
        F.col("start_date").isNotNull() & F.col("team_01").isNotNull() & F.col("team_02").isNotNull()
        & (F.col("team_01") != F.col("team_02")) & F.col("winner").isin(F.col("team_01"), F.col("team_02"))
    ).withColumn("_day", F.datediff("start_date", F.lit("1970-01-01")))
    sides = m.select("match_id", "_day", F.col("team_01").alias("team"), (F.col("winner") == F.col("team_01"))
                     .cast("int").alias("won")).unionByName(
        m.select("match_id", "_day", F.col("team_02").alias("team"), (F.col("winner") == F.col("team_02"))
                 .cast("int").alias("won"))
    )
    # Running totals per team, spread over tasks so a team playing a large
    # share of all matches is not one window task; the matches of the same
    # day (a handful per team) are then taken back out, leaving strictly
    # earlier results only.
    run = grouped_running_sums(
        sides, ["team"], [F.col("_day").asc(), F.col("match_id").asc()], {"_n": F.lit(1), "_w": F.col("won")}
    )
    same_day = Window.partitionBy("team", "_day").orderBy("match_id").rowsBetween(Window.unboundedPreceding, 0)
    form = run.select(
        "match_id", "team",
        (F.col("_n") - F.count(F.lit(1)).over(same_day)).alias("played"),
        (F.col("_w") - F.sum("won").over(same_day)).alias("wins"),
    ).withColumn("rate", (F.col("wins") + 1.0) / (F.col("played") + 2.0))
    f1 = form.select("match_id", F.col("team").alias("team_01"), F.col("rate").alias("rate_01"),
                     F.log1p("played").alias("exp_01"))
    f2 = form.select("match_id", F.col("team").alias("team_02"), F.col("rate").alias("rate_02"),
                     F.log1p("played").alias("exp_02"))
    data = (
        m.join(f1, ["match_id", "team_01"]).join(f2, ["match_id", "team_02"])
        .withColumn("rate_diff", F.col("rate_01") - F.col("rate_02"))
        .withColumn("toss_01", (F.col("toss_winner") == F.col("team_01")).cast("double"))
        .withColumn("bat_first", (F.col("toss_decision") == "bat").cast("double"))
        .withColumn("label", (F.col("winner") == F.col("team_01")).cast("double"))
        .fillna(0.0, ["toss_01", "bat_first"])
    )
    # Team and venue identities are left to the form features: one-hot
    # columns per team overfit the few matches each team has played.
    stages, encoded = _categorical(["match_type", "gender", "team_type"])
    assembler = VectorAssembler(
        inputCols=["rate_01", "rate_02", "rate_diff", "exp_01", "exp_02", "toss_01", "bat_first", *encoded],
        outputCol="features",
    )
    model_spec = Pipeline(stages=[*stages, assembler, LogisticRegression(regParam=0.1, maxIter=100)])
    train, score = _split(data, split)
    fitted = model_spec.fit(train)
    out = fitted.transform(score)
    return out.select("match_id", vector_to_array("probability")[1].alias("p_team_01_win"))


# ---------------------------------------------------------------- wicket chance

def wicket_risk_model(docs: DataFrame, teams: DataFrame, split: _dt.date = SPLIT) -> DataFrame:
    """Chance that a delivery takes a wicket, from the state of the innings before it."""
    i = F.col("info")
    docs_p = D.co_partition(docs)
    dl = D.deliveries(
        docs_p,
        carry=[
            C.as_date(C.first_element(i["dates"])).alias("start_date"),
            i["match_type"].alias("match_type"),
            i["balls_per_over"].alias("balls_per_over"),
            C.first_element(i["teams"]).alias("_t1"),
            F.get(i["teams"], 1).alias("_t2"),
        ],
        innings_carry=("batting_team",),
    )
    dismissals = F.size(F.filter(F.coalesce("wickets", F.array()), lambda w: C.is_dismissal(w["kind"])))
    before = Window.partitionBy("match_id", "inning_num").orderBy("innings_row_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    dl = (
        dl.where(F.col("start_date").isNotNull())
        .withColumn("_out", dismissals)
        .withColumn("wickets_before", F.coalesce(F.sum("_out").over(before), F.lit(0)).cast("double"))
        .withColumn("runs_before", F.coalesce(F.sum(C.zero_if_null("total_runs")).over(before), F.lit(0)).cast("double"))
        .withColumn("bowling_team", C.bowling_team(F.col("batting_team"), F.col("_t1"), F.col("_t2")))
        .withColumn("label", (F.col("_out") > 0).cast("double"))
    )
    dl = canonical(canonical(dl, teams, "batting_team"), teams, "bowling_team")
    dl = dl.select(
        "match_id", "inning_num", "innings_row_id", "start_date", "match_type", "batting_team", "bowling_team",
        F.coalesce(F.col("balls_per_over"), F.lit(6)).cast("double").alias("bpo"),
        F.col("inning_num").cast("double").alias("inn"),
        F.coalesce(F.col("over"), F.lit(0)).cast("double").alias("ov"),
        F.col("ball").cast("double").alias("bl"),
        "wickets_before", "runs_before", "label",
    )
    stages, encoded = _categorical(["match_type", "batting_team", "bowling_team"])
    assembler = VectorAssembler(
        inputCols=["bpo", "inn", "ov", "bl", "wickets_before", "runs_before", *encoded], outputCol="features"
    )
    model_spec = Pipeline(stages=[*stages, assembler, LogisticRegression(regParam=0.01, maxIter=50)])
    train, score = _split(dl, split)
    out = model_spec.fit(train).transform(score)
    return out.select("match_id", "inning_num", "innings_row_id", vector_to_array("probability")[1].alias("p_wicket"))


# ---------------------------------------------------------------- first innings

def first_innings_forecast(docs: DataFrame, split: _dt.date = SPLIT, overs_seen: int = 10) -> DataFrame:
    """Final first-innings total of twenty-over matches from the score after ten overs.

    The per-match features come from the first innings' array inside the
    document row, so nothing is unnested or shuffled to build them.
    """
    i = F.col("info")
    first = F.get(F.col("innings"), 0)
    dl = R.document_deliveries(F.array(first))
    overs = F.filter(F.coalesce(first["overs"], F.array()), lambda o: o["deliveries"].isNotNull())
    early = F.flatten(F.transform(F.filter(overs, lambda o: o["over"] < overs_seen), lambda o: o["deliveries"]))
    late_overs = F.exists(overs, lambda o: (o["over"] >= overs_seen) & (F.size(o["deliveries"]) > 0))
    m = docs.where(i["match_type"].isin("T20", "IT20")).select(
        "match_id",
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        F.coalesce(i["balls_per_over"], F.lit(6)).cast("double").alias("bpo"),
        first["team"].alias("batting_team"),
        F.when(first["team"] == C.first_element(i["teams"]), F.get(i["teams"], 1))
        .otherwise(C.first_element(i["teams"])).alias("fielding_team"),
        i["venue"].alias("venue"),
        R._sum(early, lambda d: d["runs"]["total"]).cast("double").alias("runs_early"),
        R._sum(early, R._dismissals_in).cast("double").alias("wkts_early"),
        R._sum(dl, lambda d: d["runs"]["total"]).cast("double").alias("label"),
        late_overs.alias("_eligible"),
    ).where(F.col("_eligible") & F.col("start_date").isNotNull())
    stages, encoded = _categorical(["batting_team", "fielding_team", "venue"])
    assembler = VectorAssembler(inputCols=["runs_early", "wkts_early", "bpo", *encoded], outputCol="features")
    model_spec = Pipeline(stages=[*stages, assembler, LinearRegression(regParam=0.1, maxIter=100)])
    train, score = _split(m, split)
    out = model_spec.fit(train).transform(score)
    return out.select("match_id", F.col("prediction").alias("predicted_runs"))


# ---------------------------------------------------------------- roles

ROLE_FEATURES = ("runs_per_innings", "strike_rate", "balls_per_match", "wickets_per_match", "economy")


def player_role_clusters(docs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster players on career batting and bowling rates and name each cluster's role.

    A cluster is named from its centre (standardised features): 'all-rounder'
    when both its batting and bowling rates are above average, otherwise
    'batter' or 'bowler' by the larger, and 'occasional' when both are below.
    """
    bat = R.batter_career(docs).select(
        F.col("batter_id").alias("person_id"), F.col("name").alias("_bn"), "matches", "innings", "runs", "balls"
    )
    bowl = R.bowler_figures(docs).select(
        F.col("bowler_id").alias("person_id"), F.col("name").alias("_wn"), F.col("matches").alias("_bm"),
        F.col("balls").alias("_bb"), "wickets", "runs_conceded",
    )
    p = bat.join(bowl, "person_id", "full")
    matches = F.greatest(F.coalesce("matches", F.lit(0)), F.coalesce("_bm", F.lit(0)))
    feats = p.select(
        "person_id",
        F.coalesce("_bn", "_wn").alias("name"),
        (F.coalesce("runs", F.lit(0)) / F.greatest(F.coalesce("innings", F.lit(0)), F.lit(1))).alias(ROLE_FEATURES[0]),
        (100.0 * F.coalesce("runs", F.lit(0)) / F.greatest(F.coalesce("balls", F.lit(0)), F.lit(1))).alias(
            ROLE_FEATURES[1]),
        (F.coalesce("_bb", F.lit(0)) / F.greatest(matches, F.lit(1))).alias(ROLE_FEATURES[2]),
        (F.coalesce("wickets", F.lit(0)) / F.greatest(matches, F.lit(1))).alias(ROLE_FEATURES[3]),
        (6.0 * F.coalesce("runs_conceded", F.lit(0)) / F.greatest(F.coalesce("_bb", F.lit(0)), F.lit(1))).alias(
            ROLE_FEATURES[4]),
    )
    spec = Pipeline(stages=[
        VectorAssembler(inputCols=list(ROLE_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = spec.fit(feats)
    centres = model.stages[-1].clusterCenters()
    names = {}
    for c, centre in enumerate(centres):
        batting = (centre[0] + centre[1]) / 2
        bowling = (centre[2] + centre[3]) / 2
        if batting > 0 and bowling > 0:
            names[c] = "all-rounder"
        elif batting <= 0 and bowling <= 0:
            names[c] = "occasional"
        else:
            names[c] = "batter" if batting > bowling else "bowler"
    role = F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))])
    out = model.transform(feats)
    return out.select("person_id", "name", "cluster", role[F.col("cluster")].alias("role"), *ROLE_FEATURES)
