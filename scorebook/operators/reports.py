"""Reporting queries over match documents: results, batting, bowling and data quality.

Where a figure is a property of one document (its totals, its innings-one
score, its teams' runs) it is computed inside the document row with
higher-order functions, so nothing is unnested or shuffled for it; the only
exchange is then the small partial aggregate. Per-delivery figures unnest
with ``documents.deliveries`` and aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D
from scorebook.operators.lookups import canonical, team_columns_canonical
from scorebook.operators.numbering import grouped_running_sums

z = C.zero_if_null


def document_deliveries(innings: Column | None = None) -> Column:
    """Every delivery of a document as one array, in document order."""
    inn = F.col("innings") if innings is None else innings
    return F.flatten(
        F.transform(
            F.filter(F.coalesce(inn, F.array()), lambda i: i["overs"].isNotNull()),
            lambda i: F.flatten(
                F.transform(F.filter(i["overs"], lambda o: o["deliveries"].isNotNull()), lambda o: o["deliveries"])
            ),
        )
    )


def _count(arr: Column, pred) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + F.when(pred(x), 1).otherwise(0))


def _sum(arr: Column, value) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(value(x), F.lit(0)).cast("bigint"))


def _dismissals_in(d: Column) -> Column:
    return F.size(F.filter(F.coalesce(d["wickets"], F.array()), lambda w: C.is_dismissal(w["kind"])))


def _legal(wides: Column, noballs: Column) -> Column:
    return (z(wides) == 0) & (z(noballs) == 0)


# ---------------------------------------------------------------- match results

def match_results_base(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per document: date, season, event, result and canonical team names."""
    i = F.col("info")
    base = docs.select(
        "match_id",
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        C.season_year(i["season"]).alias("season"),
        i["event"]["name"].alias("event"),
        i["match_type"].alias("match_type"),
        C.first_element(i["teams"]).alias("team_01"),
        F.get(i["teams"], 1).alias("team_02"),
        i["outcome"]["winner"].alias("winner"),
        i["outcome"]["result"].alias("result"),
    )
    return team_columns_canonical(base, teams, ["team_01", "team_02", "winner"])


def _team_rows(results: DataFrame, *keys: str) -> DataFrame:
    """One row per (match, non-NULL team), a team playing itself counting once."""
    teams = F.array_distinct(F.filter(F.array("team_01", "team_02"), lambda t: t.isNotNull()))
    return results.select(*keys, "match_id", "winner", "result", F.explode(teams).alias("team"))


def points_contributions(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (match, team) of a named event: the match's result for that team as 0/1 counts.

    Standings are sums of these rows, so they can be kept up to date by
    appending the rows of newly landed matches.
    """
    r = match_results_base(docs, teams).where(F.col("event").isNotNull())
    t = _team_rows(r, "event", "season")
    decided = F.col("winner").isNotNull()
    return t.select(
        "match_id", "event", "season", "team",
        C.flag(F.col("winner") == F.col("team")).alias("won"),
        C.flag(decided & (F.col("winner") != F.col("team"))).alias("lost"),
        C.flag(~decided & (F.col("result") == "tie")).alias("tied"),
        C.flag(~decided & (F.col("result") == "draw")).alias("drawn"),
        C.flag(~decided & ~F.coalesce(F.col("result").isin("tie", "draw"), F.lit(False))).alias("no_result"),
    )


def standings(contributions: DataFrame) -> DataFrame:
    """Sum per-match contributions into (event, season, team) standings with points."""
    g = contributions.groupBy("event", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("won", "lost", "tied", "drawn", "no_result")],
    )
    return g.withColumn("points", 2 * F.col("won") + F.col("tied") + F.col("drawn") + F.col("no_result"))


def points_table(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings per (event, season, team): results and points (2 a win, 1 a tie, draw or no result)."""
    return standings(points_contributions(docs, teams))


def team_season_record(docs: DataFrame, teams: DataFrame) -> DataFrame:
    r = match_results_base(docs, teams)
    t = _team_rows(r, "season")
    decided = F.col("winner").isNotNull()
    return t.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(C.flag(F.col("winner") == F.col("team"))).cast("bigint").alias("won"),
        F.sum(C.flag(decided & (F.col("winner") != F.col("team")))).cast("bigint").alias("lost"),
        F.sum(C.flag(~decided)).cast("bigint").alias("no_decision"),
    )


def head_to_head(docs: DataFrame, teams: DataFrame) -> DataFrame:
    r = match_results_base(docs, teams).where(
        F.col("team_01").isNotNull() & F.col("team_02").isNotNull() & (F.col("team_01") != F.col("team_02"))
    )
    p = r.select(
        F.least("team_01", "team_02").alias("team_a"), F.greatest("team_01", "team_02").alias("team_b"), "winner"
    )
    return p.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(C.flag(F.col("winner") == F.col("team_a"))).cast("bigint").alias("team_a_wins"),
        F.sum(C.flag(F.col("winner") == F.col("team_b"))).cast("bigint").alias("team_b_wins"),
        F.sum(C.flag(~F.coalesce(F.col("winner").isin(F.col("team_a"), F.col("team_b")), F.lit(False))))
        .cast("bigint")
        .alias("no_winner"),
    )


def toss_impact(docs: DataFrame) -> DataFrame:
    i = F.col("info")
    m = docs.select(
        i["match_type"].alias("match_type"),
        i["toss"]["decision"].alias("toss_decision"),
        i["toss"]["winner"].alias("toss_winner"),
        i["outcome"]["winner"].alias("winner"),
    )
    g = m.groupBy("match_type", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(C.flag(F.col("winner").isNotNull())).cast("bigint").alias("decided"),
        F.sum(C.flag(F.col("winner").isNotNull() & (F.col("toss_winner") == F.col("winner"))))
        .cast("bigint")
        .alias("toss_winner_won"),
    )
    return g.withColumn(
        "share", F.when(F.col("decided") > 0, F.col("toss_winner_won") / F.col("decided")).cast("double")
    )


def venue_summary(docs: DataFrame, venues: DataFrame) -> DataFrame:
    """Per ground (or the venue as written when unmapped): results and mean first-innings score."""
    i = F.col("info")
    first = F.get(F.col("innings"), 0)
    first_dl = document_deliveries(F.array(first))
    m = docs.select(
        i["venue"].alias("_venue"),
        i["outcome"]["winner"].alias("winner"),
        first["team"].alias("_first_team"),
        F.size(first_dl).alias("_n1"),
        _sum(first_dl, lambda d: d["runs"]["total"]).alias("_r1"),
    )
    v = venues.select(F.col("venue").alias("_v"), "ground")
    j = m.join(v, m["_venue"] == v["_v"], "left").withColumn("venue", F.coalesce("ground", "_venue"))
    decided = F.col("winner").isNotNull()
    return j.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(C.flag(decided)).cast("bigint").alias("decided"),
        F.sum(C.flag(decided & (F.col("winner") == F.col("_first_team")))).cast("bigint").alias("bat_first_wins"),
        F.avg(F.when(F.col("_n1") > 0, F.col("_r1"))).alias("first_innings_avg"),
    )


def match_results(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """One line per match: canonical teams and winner, margin and each side's runs."""
    i = F.col("info")
    t1 = C.first_element(i["teams"])
    t2 = F.get(i["teams"], 1)

    def runs_of(team: Column) -> Column:
        inns = F.filter(F.coalesce(F.col("innings"), F.array()), lambda x: x["team"] == team)
        total = _sum(document_deliveries(inns), lambda d: d["runs"]["total"])
        return F.when(team.isNotNull(), total)

    base = docs.select(
        "match_id",
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        t1.alias("team_01"),
        t2.alias("team_02"),
        i["outcome"]["winner"].alias("winner"),
        F.when(i["outcome"]["winner"].isNotNull(), F.lit("win")).otherwise(i["outcome"]["result"]).alias("result"),
        C.first_key(i["outcome"]["by"]).alias("win_by"),
        C.last_value(i["outcome"]["by"]).alias("win_margin"),
        runs_of(t1).alias("team_01_runs"),
        runs_of(t2).alias("team_02_runs"),
    )
    return team_columns_canonical(base, teams, ["team_01", "team_02", "winner"])


def winning_streaks(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, with the first and last match of the earliest such run.

    A team's matches are numbered, and the non-wins counted, with running sums
    that spread a team over several tasks (``numbering.grouped_running_sums``),
    since one team may play a large share of all matches. Consecutive wins
    share their count of earlier non-wins, so each streak is one group of an
    ordinary aggregate.
    """
    r = match_results_base(docs, teams).where(F.col("start_date").isNotNull())
    t = _team_rows(r, "start_date").withColumn("won", C.flag(F.col("winner") == F.col("team")))
    t = grouped_running_sums(
        t.select("team", "start_date", "match_id", "won"),
        ["team"],
        [F.col("start_date").asc(), F.col("match_id").asc()],
        {"_pos": F.lit(1), "_grp": 1 - F.col("won")},
    )
    runs = (
        t.where(F.col("won") == 1)
        .groupBy("team", "_grp")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min("_pos").alias("_first_pos"),
            F.min_by("match_id", "_pos").alias("streak_start"),
            F.max_by("match_id", "_pos").alias("streak_end"),
        )
    )
    best = runs.groupBy("team").agg(
        F.max_by(F.struct("length", "streak_start", "streak_end"),
                 F.struct("length", (-F.col("_first_pos")).alias("_neg"))).alias("_b")
    )
    all_teams = t.select("team").distinct()
    j = all_teams.join(best, "team", "left")
    return j.select(
        "team",
        F.coalesce(F.col("_b.length"), F.lit(0)).cast("bigint").alias("longest"),
        F.col("_b.streak_start").alias("streak_start"),
        F.col("_b.streak_end").alias("streak_end"),
    )


def umpire_appearances(docs: DataFrame) -> DataFrame:
    i = F.col("info")
    u = docs.select(
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        F.explode(F.array_distinct(i["officials"]["umpires"])).alias("umpire"),
    ).where(F.col("umpire").isNotNull())
    return u.groupBy("umpire").agg(
        F.count(F.lit(1)).alias("matches"), F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date")
    )


def late_arrivals(docs: DataFrame, days: int = 30) -> DataFrame:
    """Documents that landed more than ``days`` calendar days after their last match day."""
    end = C.as_date(C.last_element(F.col("info.dates")))
    m = docs.select("match_id", end.alias("end_date"), "landed_at").where(F.col("end_date").isNotNull())
    m = m.withColumn("days_late", F.datediff(F.to_date("landed_at"), F.col("end_date")).cast("int"))
    return m.where(F.col("days_late") > days)


# ---------------------------------------------------------------- deliveries

def season_summary(docs: DataFrame) -> DataFrame:
    """Per (season, format): matches, deliveries, runs, wickets, fours and sixes."""
    i = F.col("info")
    dl = document_deliveries()
    per_doc = docs.select(
        C.season_year(i["season"]).alias("season"),
        i["match_type"].alias("match_type"),
        F.size(dl).cast("bigint").alias("_n"),
        _sum(dl, lambda d: d["runs"]["total"]).alias("_runs"),
        _sum(dl, _dismissals_in).alias("_wkts"),
        _count(dl, lambda d: d["runs"]["batter"] == 4).alias("_fours"),
        _count(dl, lambda d: d["runs"]["batter"] >= 6).alias("_sixes"),
    )
    return per_doc.groupBy("season", "match_type").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("_n").alias("deliveries"),
        F.sum("_runs").alias("runs"),
        F.sum("_wkts").alias("wickets"),
        F.sum("_fours").alias("fours"),
        F.sum("_sixes").alias("sixes"),
    )


def over_phase_rates(docs: DataFrame) -> DataFrame:
    """Runs and wickets per over number and format.

    Overs, not deliveries, are unnested: each over's runs and wickets are
    totals over its own deliveries array.
    """
    inn = D.innings(docs, [F.col("info.match_type").alias("match_type")])
    ov = inn.select(
        "match_type", "match_id", "inning_num",
        F.explode(F.filter("overs", lambda o: F.coalesce(F.size(o["deliveries"]), F.lit(0)) > 0)).alias("o"),
    )
    per_over = ov.select(
        "match_type", F.col("o.over").alias("over"), "match_id", "inning_num",
        D.array_total(F.col("o.deliveries"), lambda d: d["runs"]["total"]).alias("_runs"),
        D.array_total(F.col("o.deliveries"), D.dismissal_count).alias("_w"),
    )
    per_innings_over = per_over.groupBy("match_type", "over", "match_id", "inning_num").agg(
        F.sum("_runs").alias("_runs"), F.sum("_w").alias("_w")
    )
    g = per_innings_over.groupBy("match_type", "over").agg(
        F.count(F.lit(1)).alias("overs_bowled"),
        F.sum("_runs").cast("bigint").alias("runs"),
        F.sum("_w").cast("bigint").alias("wickets"),
    )
    return g.withColumn("avg_runs", (F.col("runs") / F.col("overs_bowled")).cast("double"))


def partnerships(docs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive deliveries with the same unordered pair at the crease."""
    dl = D.deliveries(docs, innings_carry=())
    a, b = F.col("batter"), F.col("non_striker")
    dl = dl.select(
        "match_id", "inning_num", "innings_row_id", "total_runs", "wides", "noballs", "wickets",
        F.least(a, b).alias("b1"),
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("string")).otherwise(F.greatest(a, b)).alias("b2"),
    )
    order = Window.partitionBy("match_id", "inning_num").orderBy("innings_row_id")
    prev1, prev2 = F.lag("b1").over(order), F.lag("b2").over(order)
    same = prev1.eqNullSafe(F.col("b1")) & prev2.eqNullSafe(F.col("b2"))
    first = F.row_number().over(order) == 1
    dl = dl.withColumn("_new", C.flag(first | ~same))
    dl = dl.withColumn("partnership_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = F.size(F.filter(F.coalesce("wickets", F.array()), lambda w: C.is_dismissal(w["kind"]))) > 0
    return dl.groupBy("match_id", "inning_num", "partnership_no").agg(
        F.first("b1").alias("batter_1"),
        F.first("b2").alias("batter_2"),
        F.sum(z("total_runs")).alias("runs"),
        F.sum(C.flag(_legal(F.col("wides"), F.col("noballs")))).cast("bigint").alias("balls"),
        F.max_by(ends, "innings_row_id").alias("ended_by_wicket"),
    ).withColumn("partnership_no", F.col("partnership_no").cast("bigint"))


def fall_of_wickets(docs: DataFrame) -> DataFrame:
    dl = D.deliveries(docs, innings_carry=())
    order = Window.partitionBy("match_id", "inning_num").orderBy("innings_row_id")
    dl = dl.withColumn("score", F.sum(z("total_runs")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    w = D.wicket_entries(dl, ["match_id", "inning_num", "innings_row_id", "over", "ball", "score"])
    w = w.where(C.is_dismissal(F.col("w_kind")))
    order_w = Window.partitionBy("match_id", "inning_num").orderBy("innings_row_id", "wicket_pos")
    return w.select(
        "match_id", "inning_num",
        F.row_number().over(order_w).cast("bigint").alias("wicket_no"),
        F.col("w_player_out").alias("player_out"),
        F.col("w_kind").alias("kind"),
        F.col("score").cast("bigint").alias("score"),
        "over", "ball",
    )


def dismissal_kind_summary(docs: DataFrame) -> DataFrame:
    dl = D.deliveries(docs, innings_carry=())
    w = dl.select(F.explode("wickets").alias("w")).select(F.col("w.kind").alias("kind"))
    g = w.groupBy("kind").agg(F.count(F.lit(1)).alias("entries"))
    # One row per kind: a window over the whole (tiny) aggregate gives the total.
    total = F.sum("entries").over(Window.partitionBy())
    return g.select(
        "kind", "entries", (F.col("entries") / total).cast("double").alias("share"),
        C.credited_to_bowler(F.col("kind")).alias("credited_to_bowler"),
    )


def extras_conceded(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Extras conceded per canonical bowling team; each innings' totals come from its own row."""
    i = F.col("info")
    inn = D.innings(docs, [C.first_element(i["teams"]).alias("_t1"), F.get(i["teams"], 1).alias("_t2")])
    dl = F.flatten(F.transform(F.filter("overs", lambda o: o["deliveries"].isNotNull()), lambda o: o["deliveries"]))
    per_innings = inn.select(
        C.bowling_team(F.col("batting_team"), F.col("_t1"), F.col("_t2")).alias("bowling_team"),
        dl.alias("_dl"),
    ).where(F.size("_dl") > 0).select(
        "bowling_team",
        *[D.array_total(F.col("_dl"), D.extras_field(c)).alias(c) for c in ("wides", "noballs", "byes", "legbyes",
                                                                              "penalty")],
        D.array_total(F.col("_dl"), lambda d: d["runs"]["extras"]).alias("extras"),
    )
    per_innings = canonical(per_innings, teams, "bowling_team")
    return per_innings.groupBy("bowling_team").agg(
        F.count(F.lit(1)).alias("innings"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("wides", "noballs", "byes", "legbyes", "penalty")],
        F.sum("extras").cast("bigint").alias("total"),
    )


def score_consistency_check(docs: DataFrame) -> DataFrame:
    dl = D.deliveries(docs, innings_carry=())
    parts = z("byes") + z("legbyes") + z("wides") + z("noballs") + z("penalty")
    check = (
        F.when(z("total_runs") != z("batter_runs") + z("extras"), F.lit("total"))
        .when(z("extras") != parts, F.lit("extras"))
    )
    return dl.select("match_id", "inning_num", "innings_row_id", check.alias("check")).where(F.col("check").isNotNull())


# ---------------------------------------------------------------- people

def _people_deliveries(docs: DataFrame, carry=()) -> DataFrame:
    return D.deliveries(docs, people=True, carry=list(carry), innings_carry=())


def fielder_dismissals(docs: DataFrame) -> DataFrame:
    dl = _people_deliveries(docs)
    w = dl.select(F.explode("wickets_resolved").alias("w"))
    f = w.select(F.col("w.kind").alias("kind"), F.explode("w.fielders").alias("f")).where(F.col("f.id").isNotNull())
    k = F.col("kind")
    return f.groupBy(F.col("f.id").alias("fielder_id")).agg(
        F.sum(C.flag(k == "caught")).cast("bigint").alias("catches"),
        F.sum(C.flag(k == "run out")).cast("bigint").alias("run_outs"),
        F.sum(C.flag(k == "stumped")).cast("bigint").alias("stumpings"),
        F.sum(C.flag(~F.coalesce(k.isin("caught", "run out", "stumped"), F.lit(False)))).cast("bigint").alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def batter_vs_bowler(docs: DataFrame) -> DataFrame:
    dl = _people_deliveries(docs).where(F.col("batter_id").isNotNull() & F.col("bowler_id").isNotNull())
    outs = F.size(
        F.filter(
            F.coalesce("wickets_resolved", F.array()),
            lambda w: C.credited_to_bowler(w["kind"]) & (w["player_out_id"] == F.col("batter_id")),
        )
    )
    return dl.groupBy("batter_id", "bowler_id").agg(
        F.sum(C.flag(z("wides") == 0)).cast("bigint").alias("balls"),
        F.sum(z("batter_runs")).cast("bigint").alias("runs"),
        F.sum(outs).cast("bigint").alias("dismissals"),
    )


def frequent_batter_bowler_pairs(docs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` match-ups with most balls faced.

    Counts are exact (a partial aggregate per pair) and the top ``k`` is a
    distributed top-k, so the estimate equals the true count.
    """
    pairs = batter_vs_bowler(docs)
    top = pairs.orderBy(F.col("balls").desc(), "batter_id", "bowler_id").limit(k)
    return top.select("batter_id", "bowler_id", F.col("balls").cast("double").alias("balls_estimate"))


def player_of_match_counts(docs: DataFrame) -> DataFrame:
    i = F.col("info")
    potm = C.player_of_match_name(i["player_of_match"])
    m = docs.select(
        C.lookup(F.col(D.PEOPLE), potm).alias("person_id"),
        potm.alias("name"),
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
    ).where(F.col("person_id").isNotNull())
    return m.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("awards"),
        F.min("start_date").alias("first_award"),
        F.max("start_date").alias("last_award"),
    )


def batter_innings(docs: DataFrame) -> DataFrame:
    """Per (match, innings, batter id): runs and balls faced (without wides)."""
    dl = _people_deliveries(docs).where(F.col("batter_id").isNotNull())
    return dl.groupBy("match_id", "inning_num", "batter_id").agg(
        F.sum(z("batter_runs")).cast("bigint").alias("runs"),
        F.sum(C.flag(z("wides") == 0)).cast("bigint").alias("balls"),
    )


def batter_milestones(docs: DataFrame) -> DataFrame:
    b = batter_innings(docs).where(F.col("runs") >= 50)
    return b.withColumn("milestone", F.when(F.col("runs") >= 100, F.lit("100")).otherwise(F.lit("50")))


def top_scorers_per_season(docs: DataFrame, k: int = 5) -> DataFrame:
    dl = _people_deliveries(docs, carry=[C.season_year(F.col("info.season")).alias("season")])
    dl = dl.where(F.col("season").isNotNull() & F.col("batter_id").isNotNull())
    g = dl.groupBy("season", "batter_id").agg(F.sum(z("batter_runs")).cast("bigint").alias("runs"))
    rank = F.row_number().over(Window.partitionBy("season").orderBy(F.col("runs").desc(), "batter_id"))
    return g.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("season", "rank", "batter_id", "runs")


def rolling_batter_form(docs: DataFrame, span: int = 10) -> DataFrame:
    """Runs over each batter's last ``span`` innings, at every innings batted.

    Positions and cumulative runs come from running sums that spread a
    batter's innings over tasks (``numbering.grouped_running_sums``); the
    rolling total is the cumulative runs minus those ``span`` innings
    earlier, found by an equi-join on (batter, position).
    """
    dl = _people_deliveries(docs, carry=[C.as_date(C.first_element(F.col("info.dates"))).alias("start_date")])
    inns = dl.where(F.col("batter_id").isNotNull()).groupBy("batter_id", "match_id", "inning_num", "start_date").agg(
        F.sum(z("batter_runs")).cast("bigint").alias("runs")
    )
    ordered = grouped_running_sums(
        inns,
        ["batter_id"],
        [F.col("start_date").asc_nulls_last(), F.col("match_id").asc(), F.col("inning_num").asc()],
        {"innings_no": F.lit(1).cast("bigint"), "_cum": F.col("runs")},
    )
    earlier = ordered.select(
        F.col("batter_id").alias("_b"), (F.col("innings_no") + span).alias("_n"), F.col("_cum").alias("_cum_before")
    )
    j = ordered.join(earlier, (ordered["batter_id"] == earlier["_b"]) & (ordered["innings_no"] == earlier["_n"]), "left")
    return j.select(
        "batter_id", "match_id", "inning_num",
        F.col("innings_no").cast("bigint").alias("innings_no"),
        "runs",
        (F.col("_cum") - F.coalesce(F.col("_cum_before"), F.lit(0))).cast("bigint").alias("rolling_runs"),
    )


def batting_position_runs(docs: DataFrame) -> DataFrame:
    dl = D.deliveries(docs, batting_order=True, innings_carry=()).where(F.col("batter_id").isNotNull())
    per_innings = dl.groupBy("batting_order", "match_id", "inning_num").agg(
        F.sum(C.flag(z("wides") == 0)).alias("balls"),
        F.sum(z("batter_runs")).alias("runs"),
        F.sum(C.flag(F.col("batter_runs") == 4)).alias("fours"),
        F.sum(C.flag(F.col("batter_runs") >= 6)).alias("sixes"),
    )
    return per_innings.groupBy(F.col("batting_order").cast("bigint").alias("batting_order")).agg(
        F.count(F.lit(1)).alias("innings"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("balls", "runs", "fours", "sixes")],
    )


def batter_career(docs: DataFrame) -> DataFrame:
    dl = _people_deliveries(docs)
    faced = dl.where(F.col("batter_id").isNotNull())
    per_innings = faced.groupBy("batter_id", "match_id", "inning_num").agg(
        F.min("batter_name").alias("name"),
        F.sum(z("batter_runs")).alias("runs"),
        F.sum(C.flag(z("wides") == 0)).alias("balls"),
        F.sum(C.flag(F.col("batter_runs") == 4)).alias("fours"),
        F.sum(C.flag(F.col("batter_runs") >= 6)).alias("sixes"),
    )
    career = per_innings.groupBy("batter_id").agg(
        F.min("name").alias("name"),
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("balls").cast("bigint").alias("balls"),
        F.sum("fours").cast("bigint").alias("fours"),
        F.sum("sixes").cast("bigint").alias("sixes"),
        F.max("runs").cast("bigint").alias("highest"),
    )
    outs = (
        dl.select(F.explode("wickets_resolved").alias("w"))
        .where(C.is_dismissal(F.col("w.kind")) & F.col("w.player_out_id").isNotNull())
        .groupBy(F.col("w.player_out_id").alias("batter_id"))
        .agg(F.count(F.lit(1)).alias("outs"))
    )
    j = career.join(outs, "batter_id", "left").withColumn("outs", F.coalesce("outs", F.lit(0)).cast("bigint"))
    return j.select(
        "batter_id", "name", "matches", "innings", "runs", "balls", "outs",
        F.when(F.col("outs") > 0, F.col("runs") / F.col("outs")).cast("double").alias("average"),
        F.when(F.col("balls") > 0, 100.0 * F.col("runs") / F.col("balls")).cast("double").alias("strike_rate"),
        "fours", "sixes", "highest",
    )


def bowler_figures(docs: DataFrame) -> DataFrame:
    dl = _people_deliveries(docs).where(F.col("bowler_id").isNotNull())
    legal = _legal(F.col("wides"), F.col("noballs"))
    wkts = F.size(F.filter(F.coalesce("wickets_resolved", F.array()), lambda w: C.credited_to_bowler(w["kind"])))
    g = dl.groupBy("bowler_id").agg(
        F.min("bowler_name").alias("name"),
        F.count_distinct("match_id").alias("matches"),
        F.sum(C.flag(legal)).cast("bigint").alias("balls"),
        F.sum(z("batter_runs") + z("wides") + z("noballs")).cast("bigint").alias("runs_conceded"),
        F.sum(wkts).cast("bigint").alias("wickets"),
        F.sum(C.flag(legal & (z("total_runs") == 0))).cast("bigint").alias("dot_balls"),
    )
    return g.withColumn(
        "economy", F.when(F.col("balls") > 0, 6.0 * F.col("runs_conceded") / F.col("balls")).cast("double")
    )


def unregistered_people(docs: DataFrame) -> DataFrame:
    """Names used on deliveries that the document's own registry does not list."""
    dl = _people_deliveries(docs)
    pairs = F.concat(
        F.array(
            F.struct(F.lit("batter").alias("role"), F.col("batter").alias("name"), F.col("batter_id").alias("id")),
            F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("name"), F.col("bowler_id").alias("id")),
            F.struct(F.lit("non_striker").alias("role"), F.col("non_striker").alias("name"),
                     F.col("non_striker_id").alias("id")),
        ),
        F.transform(
            F.coalesce("wickets_resolved", F.array()),
            lambda w: F.struct(F.lit("player_out").alias("role"), w["player_out"].alias("name"),
                               w["player_out_id"].alias("id")),
        ),
        F.flatten(
            F.transform(
                F.coalesce("wickets_resolved", F.array()),
                lambda w: F.transform(
                    F.coalesce(w["fielders"], F.array()),
                    lambda f: F.struct(F.lit("fielder").alias("role"), f["name"].alias("name"), f["id"].alias("id")),
                ),
            )
        ),
    )
    u = dl.select("match_id", F.explode(pairs).alias("p")).where(
        F.col("p.name").isNotNull() & F.col("p.id").isNull()
    )
    return u.groupBy("match_id", F.col("p.role").alias("role"), F.col("p.name").alias("name")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def player_identity_conflicts(docs: DataFrame) -> DataFrame:
    r = D.registry(docs)
    g = r.groupBy("person_id").agg(
        F.array_sort(F.collect_set("person_name")).alias("names"),
        F.count_distinct("match_id").alias("matches"),
    )
    return g.select("person_id", F.size("names").cast("bigint").alias("spellings"), "names", "matches").where(
        F.col("spellings") >= 2
    )


def approx_distinct_players(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct batters, non-strikers and bowlers per season."""
    dl = _people_deliveries(docs, carry=[C.season_year(F.col("info.season")).alias("season")])
    ids = dl.where(F.col("season").isNotNull()).select(
        "season", F.explode(F.array("batter_id", "non_striker_id", "bowler_id")).alias("pid")
    ).where(F.col("pid").isNotNull())
    return ids.groupBy("season").agg(F.approx_count_distinct("pid", rsd).cast("double").alias("players_estimate"))


def innings_total_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    card = D.innings_scorecard(docs)
    fmt = docs.select("match_id", F.col("info.match_type").alias("match_type"))
    j = card.join(fmt, "match_id")
    g = j.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("runs", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "match_type", "innings",
        *[F.col("_q")[k].cast("double").alias(n) for k, n in enumerate(("p50", "p90", "p99"))],
    )


def top_innings_totals(docs: DataFrame, k: int = 10) -> DataFrame:
    card = D.innings_scorecard(docs)
    top = card.orderBy(F.col("runs").desc(), "match_id", "inning_num").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("runs").desc(), "match_id", "inning_num"))
    # The window runs over the ``k`` rows that survive the distributed top-k.
    return top.select(rank.cast("int").alias("rank"), "match_id", "inning_num", "batting_team", "runs")


# ---------------------------------------------------------------- lookups

def league_mismatch_audit(docs: DataFrame, teams: DataFrame) -> DataFrame:
    i = F.col("info")
    m = docs.select(C.first_element(i["teams"]).alias("team_01"), F.get(i["teams"], 1).alias("team_02"))
    t = teams.select("team_name", "league")
    l1 = t.select(F.col("team_name").alias("_a"), F.col("league").alias("team_01_league"))
    l2 = t.select(F.col("team_name").alias("_b"), F.col("league").alias("team_02_league"))
    j = m.join(l1, m["team_01"] == l1["_a"]).join(l2, m["team_02"] == l2["_b"])
    j = j.where(F.col("team_01_league") != F.col("team_02_league"))
    return j.groupBy("team_01", "team_02", "team_01_league", "team_02_league").agg(F.count(F.lit(1)).alias("matches"))


def unmapped_lookups(docs: DataFrame, team_map: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Team names and venues used in documents that no lookup row covers (exact match)."""
    i = F.col("info")
    team_names = F.array_distinct(
        F.filter(
            F.concat(
                F.coalesce(i["teams"], F.array()),
                F.array(i["toss"]["winner"], i["outcome"]["winner"]),
                F.transform(F.coalesce(F.col("innings"), F.array()), lambda x: x["team"]),
            ),
            lambda n: n.isNotNull(),
        )
    )
    teams_used = docs.select("match_id", F.explode(team_names).alias("name"))
    venues_used = docs.select("match_id", i["venue"].alias("name")).where(F.col("name").isNotNull())
    known_teams = team_map.select(F.col("team_name").alias("name")).distinct()
    known_venues = venue_map.select(F.col("venue").alias("name")).distinct()
    t = teams_used.join(known_teams, "name", "left_anti").groupBy("name").agg(
        F.count_distinct("match_id").alias("matches")
    )
    v = venues_used.join(known_venues, "name", "left_anti").groupBy("name").agg(
        F.count_distinct("match_id").alias("matches")
    )
    return t.select(F.lit("team").alias("lookup"), "name", "matches").unionByName(
        v.select(F.lit("venue").alias("lookup"), "name", "matches")
    )
