"""The one-row-per-delivery wide table, its numbering and batting order.

Plan shape: a one-row-per-innings table of sizes is numbered over the global
chronological order (``numbering.dense_number``, range-partitioned) and
gathered per match; it and the lookups are joined to the compact document
rows, broadcast when their size allows, and the deliveries are unnested last. Within an innings
the deliveries are sorted inside the row, so ``row_id`` and
``match_row_id`` are the innings' first numbers plus the delivery's rank and
no delivery row is shuffled or sorted. Batting order is computed on the
innings row as well.

Two modes. By default each delivery takes one number and the toss winner is
the toss winner. ``compat=True`` gives the legacy layout: numbers are
handed out over the delivery x wicket x fielder fan-out before it is undone
(so balls and row ids have gaps), the venue comes from the lookup (NULL when
unmapped) and ``toss_winner`` holds the canonical match winner when there is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D
from scorebook.operators.lookups import canonical
from scorebook.operators.numbering import dense_number
from scorebook.sources.sinks import settled

WIDE_COLUMNS = (
    "row_id", "match_row_id", "innings_row_id", "match_id", "innings_id", "start_date", "end_date",
    "event", "venue", "ground", "city", "country", "balls_per_over", "gender", "match_type",
    "match_referee", "umpire_01", "umpire_02", "winner", "win_by", "win_margin", "result",
    "player_of_match", "player_of_match_id", "season", "team_01", "team_02", "toss_winner",
    "toss_decision", "batting_team", "bowling_team", "inning_num", "declared", "batter", "batter_id",
    "bowler", "bowler_id", "non_striker", "non_striker_id", "fielder", "fielder_id", "over", "ball",
    "batter_runs", "extras", "byes", "leg_byes", "wides", "no_ball", "penalty", "runs", "sixes",
    "fours", "wicket", "wicket_type", "player_out", "player_out_id", "is_icc_event", "is_qualifier",
    "event_alias", "league", "batting_order",
)


def fanout_width(wickets: Column) -> Column:
    """Rows a delivery takes in the wicket x fielder fan-out (at least one)."""
    per_wicket = F.transform(
        F.coalesce(wickets, F.array()), lambda w: F.greatest(F.lit(1), F.coalesce(F.size(w["fielders"]), F.lit(0)))
    )
    return F.greatest(F.lit(1), F.aggregate(per_wicket, F.lit(0), lambda a, b: a + b)).cast("bigint")


def _order_keys() -> list[Column]:
    return [
        F.col("start_date").asc_nulls_last(),
        F.col("end_date").asc_nulls_last(),
        F.col("innings_id").asc(),
    ]


def innings_starts(docs: DataFrame, compat: bool = False, partitions: int | None = None) -> DataFrame:
    """Per match, a map from innings number to the innings' first row ids.

    ``row`` is the first global number: innings are ordered by start date,
    end date (NULL last) and innings id as text, and each takes as many
    numbers as it has deliveries (fan-out rows under ``compat``). ``match``
    is the first number within the match, innings ordered by id as text. Sizes come from array lengths, so nothing is unnested
    per delivery and only one small row per innings reaches the exchange.
    """
    i = F.col("info")
    inn = D.innings(
        docs,
        [
            C.as_date(C.first_element(i["dates"])).alias("start_date"),
            C.as_date(C.last_element(i["dates"])).alias("end_date"),
        ],
    )
    overs = F.filter(F.col("overs"), lambda o: o["deliveries"].isNotNull())
    zero = F.lit(0).cast("bigint")
    if compat:
        size = F.aggregate(
            overs, zero,
            lambda acc, o: acc + F.aggregate(o["deliveries"], zero, lambda a, d: a + fanout_width(d["wickets"])),
        )
    else:
        size = F.aggregate(overs, zero, lambda acc, o: acc + F.size(o["deliveries"]))
    sized = inn.select("match_id", "inning_num", "innings_id", "start_date", "end_date", size.alias("_w")).where(
        "_w > 0"
    )
    numbered = dense_number(sized, _order_keys(), "_start", weight="_w", partitions=partitions)
    in_match = Window.partitionBy("match_id").orderBy("innings_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = numbered.withColumn("_mstart", F.sum("_w").over(in_match) - F.col("_w") + 1)
    entry = F.struct("inning_num", F.struct(F.col("_start").alias("row"), F.col("_mstart").alias("match")))
    return numbered.groupBy("match_id").agg(F.map_from_entries(F.collect_list(entry)).alias("innings_start"))


MATCH_COLUMNS = (
    "start_date", "end_date", "event", "balls_per_over", "default_overs", "gender", "match_type",
    "match_referee", "umpire_01", "umpire_02", "winner", "win_by", "win_margin", "result",
    "player_of_match", "player_of_match_id", "season", "team_01", "team_02", "toss_winner",
    "toss_decision", "_team_01_raw", "_team_02_raw", "league", "venue", "ground", "city", "country",
    "is_icc_event", "is_qualifier", "event_alias",
)


def match_attributes(docs: DataFrame, teams: DataFrame, venues: DataFrame, compat: bool = False) -> DataFrame:
    """The documents with every match-level column of the wide table added.

    Team names are canonical; ``_team_01_raw`` and ``_team_02_raw`` keep the
    names as written, which decide the bowling side. The lookups are
    broadcast-joined to the document rows, so a partitioning by match survives.
    """
    i = F.col("info")
    people = F.col(D.PEOPLE)
    potm = C.player_of_match_name(i["player_of_match"])
    base = docs.select(
        "*",
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        C.as_date(C.last_element(i["dates"])).alias("end_date"),
        i["event"]["name"].alias("event"),
        i["venue"].alias("venue"),
        i["city"].alias("_doc_city"),
        i["balls_per_over"].alias("balls_per_over"),
        i["overs"].alias("default_overs"),
        i["gender"].alias("gender"),
        i["match_type"].alias("match_type"),
        C.first_element(i["officials"]["match_referees"]).alias("match_referee"),
        C.first_element(i["officials"]["umpires"]).alias("umpire_01"),
        C.last_element(i["officials"]["umpires"]).alias("umpire_02"),
        i["outcome"]["winner"].alias("winner"),
        C.first_key(i["outcome"]["by"]).alias("win_by"),
        C.last_value(i["outcome"]["by"]).alias("win_margin"),
        i["outcome"]["result"].alias("result"),
        F.when(F.map_contains_key(people, potm), potm).alias("player_of_match"),
        C.lookup(people, potm).alias("player_of_match_id"),
        C.season_year(i["season"]).alias("season"),
        C.first_element(i["teams"]).alias("team_01"),
        F.get(i["teams"], 1).alias("team_02"),
        i["toss"]["winner"].alias("toss_winner"),
        i["toss"]["decision"].alias("toss_decision"),
        C.first_element(i["teams"]).alias("_team_01_raw"),
        F.get(i["teams"], 1).alias("_team_02_raw"),
    )
    m = canonical(base, teams, "team_01", league="league")
    m = canonical(m, teams, "team_02")
    if compat:
        # The legacy layout fills the toss winner from the match winner's lookup row.
        t = teams.select(F.col("team_name").alias("_wn"), F.col("team_name_map").alias("_wm"))
        m = m.join(t, m["winner"] == t["_wn"], "left").withColumn(
            "toss_winner", F.coalesce(F.col("_wm"), F.col("toss_winner"))
        ).drop("_wn", "_wm")
        m = canonical(m, teams, "winner")
    else:
        m = canonical(m, teams, "winner")
        m = canonical(m, teams, "toss_winner")
    v = venues.select(
        F.col("venue").alias("_v"), F.col("ground"), F.col("city").alias("_lk_city"), F.col("country")
    )
    j = m.join(v, m["venue"] == v["_v"], "left")
    venue = F.col("_v") if compat else F.col("venue")
    return j.select(
        *[c for c in m.columns if c not in ("venue", "_doc_city")],
        venue.alias("venue"),
        "ground",
        C.city_fallback(F.col("_lk_city"), F.col("_doc_city")).alias("city"),
        "country",
        C.icc_flag(F.col("event")).alias("is_icc_event"),
        C.qualifier_flag(F.col("event")).alias("is_qualifier"),
        C.event_alias(F.col("event")).alias("event_alias"),
    )


def numbered_deliveries(dl: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``row_id`` and ``match_row_id`` (and the fan-out ``ball`` under ``compat``).

    ``dl`` comes from ``documents.deliveries(..., ranked=True)`` over documents
    joined with ``innings_starts``. By default a delivery's numbers are its
    innings' first numbers plus its rank in (over, ball, position) order, so
    no window is needed. Under ``compat`` a delivery takes as many numbers as
    its fan-out rows, so running sums are taken with windows over innings.
    """
    start = F.element_at("innings_start", F.col("inning_num"))
    if not compat:
        return dl.withColumn("row_id", (start["row"] + F.col("over_rank")).cast("bigint")).withColumn(
            "match_row_id", (start["match"] + F.col("over_rank")).cast("bigint")
        ).drop("innings_start", "over_rank")
    dl = dl.withColumn("_w", fanout_width(F.col("wickets")))
    running = Window.unboundedPreceding, Window.currentRow
    in_innings = Window.partitionBy("match_id", "inning_num").orderBy("over_rank").rowsBetween(*running)
    in_over = Window.partitionBy("match_id", "inning_num", "over").orderBy("innings_row_id").rowsBetween(*running)
    dl = dl.withColumn("_pre", F.sum("_w").over(in_innings) - F.col("_w"))
    dl = dl.withColumn("ball", F.sum("_w").over(in_over) - F.col("_w") + 1)
    return (
        dl.withColumn("row_id", (start["row"] + F.col("_pre")).cast("bigint"))
        .withColumn("match_row_id", (start["match"] + F.col("_pre")).cast("bigint"))
        .drop("innings_start", "over_rank", "_pre", "_w")
    )


def with_innings_starts(docs: DataFrame, compat: bool = False, partitions: int | None = None) -> DataFrame:
    """The documents with their innings' first row ids.

    The per-match table of first numbers is stored, so Spark broadcasts it
    while it is small, and the documents stay where they are; beyond that both
    sides are spread by match.
    """
    starts = settled(innings_starts(docs, compat=compat, partitions=partitions), "innings-starts")
    return docs.join(starts, "match_id", "left")


def delivery_numbering(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Ball in over, number within the match and global chronological row id, one row per delivery."""
    docs_n = with_innings_starts(docs, partitions=partitions)
    dl = D.deliveries(docs_n, ranked=True, innings_carry=(), carry=[F.col("innings_start")])
    n = numbered_deliveries(dl)
    return n.select("match_id", "innings_id", "innings_row_id", "over", "ball", "match_row_id", "row_id")


def batting_order(docs: DataFrame) -> DataFrame:
    """Each batter's position in every innings: ``innings_id, batter_id, batting_order``."""
    dl = D.deliveries(docs, batting_order=True, innings_carry=())
    return (
        dl.where(F.col("batter_id").isNotNull())
        .select("innings_id", "batter_id", "batting_order")
        .distinct()
    )


def has_deliveries(docs: DataFrame) -> DataFrame:
    """Documents with at least one delivery (a row-level test, no join)."""
    pred = F.exists(
        F.coalesce(F.col("innings"), F.array()),
        lambda i: F.exists(F.coalesce(i["overs"], F.array()), lambda o: F.coalesce(F.size(o["deliveries"]), F.lit(0)) > 0),
    )
    return docs.where(pred)


def innings_frame(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per innings with deliveries: ``match_id, start_date, inning_num`` and the canonical ``batting_team, bowling_team``."""
    side = [F.get("info.teams", k).alias(f"_team_{k}") for k in (0, 1)]
    inn = D.innings(docs, [C.as_date(C.first_element(F.col("info.dates"))).alias("start_date"), *side])
    played = inn.where(F.exists("overs", lambda o: F.coalesce(F.size(o["deliveries"]), F.lit(0)) > 0))
    sides = played.select("match_id", "start_date", "inning_num", "batting_team",
                          C.bowling_team(F.col("batting_team"), F.col("_team_0"), F.col("_team_1")).alias("bowling_team"))
    return canonical(canonical(sides, teams, "batting_team"), teams, "bowling_team")


def delivery_frame(
    docs: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    compat: bool = False,
    partitions: int | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Deliveries with every wide column; ``numbered=False`` skips the three numbering columns."""
    docs_n = with_innings_starts(docs, compat=compat, partitions=partitions) if numbered else docs
    enriched = match_attributes(docs_n, teams, venues, compat=compat)
    carry = [F.col(c) for c in MATCH_COLUMNS] + ([F.col("innings_start")] if numbered else [])
    j = D.deliveries(enriched, batting_order=True, ranked=numbered, carry=carry)
    if numbered:
        j = numbered_deliveries(j, compat=compat)
    else:
        j = j.withColumn("row_id", F.lit(None).cast("bigint")).withColumn(
            "match_row_id", F.lit(None).cast("bigint")
        )
    j = j.withColumn(
        "bowling_team", C.bowling_team(F.col("batting_team"), F.col("_team_01_raw"), F.col("_team_02_raw"))
    )
    j = canonical(j, teams, "batting_team")
    j = canonical(j, teams, "bowling_team")
    return j.select(
        "row_id", "match_row_id", "innings_row_id", "match_id", "innings_id", "start_date", "end_date",
        "event", "venue", "ground", "city", "country", "balls_per_over", "gender", "match_type",
        "match_referee", "umpire_01", "umpire_02", "winner", "win_by", "win_margin", "result",
        "player_of_match", "player_of_match_id", "season", "team_01", "team_02", "toss_winner",
        "toss_decision", "batting_team", "bowling_team", "inning_num", "declared",
        F.col("batter_name").alias("batter"), "batter_id",
        F.col("bowler_name").alias("bowler"), "bowler_id",
        F.col("non_striker_name").alias("non_striker"), "non_striker_id",
        F.col("fielder_name").alias("fielder"), "fielder_id",
        "over", "ball", "batter_runs", "extras", "byes",
        F.col("legbyes").alias("leg_byes"), "wides", F.col("noballs").alias("no_ball"), "penalty",
        F.col("total_runs").alias("runs"),
        C.six_flag(F.col("batter_runs")).alias("sixes"),
        C.four_flag(F.col("batter_runs")).alias("fours"),
        C.flag(C.is_dismissal(F.col("kind"))).alias("wicket"),
        F.col("kind").alias("wicket_type"),
        F.col("player_out_name").alias("player_out"),
        "player_out_id",
        "is_icc_event", "is_qualifier", "event_alias", "league",
        F.col("batting_order").cast("bigint").alias("batting_order"),
    )


def wide_table(
    docs: DataFrame,
    teams: DataFrame,
    venues: DataFrame,
    compat: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The 62-column wide table, one row per delivery."""
    return delivery_frame(docs, teams, venues, compat=compat, partitions=partitions)
