"""Career figures of every player as they stood before each match.

A model that predicts a match may only see what was known before it. Each
match therefore gets sums over strictly earlier days: matches of the same day
do not count, whichever of them was played first.

Figures are summed per player and day before they are accumulated. A window
then holds one row for each day a player was on the field, a number that the
calendar bounds however many deliveries or matches there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D

FIGURES = ("runs", "balls_faced", "outs", "balls_bowled", "runs_conceded", "wickets")


def _share(person: Column, played: bool, **figures: Column) -> Column:
    """What one delivery adds to a person's figures."""
    values = [F.coalesce(figures.get(name, F.lit(0)), F.lit(0)).cast("bigint").alias(name) for name in FIGURES]
    return F.struct(person.alias("person_id"), F.lit(played).alias("played"), *values)


def player_match_figures(docs: DataFrame) -> DataFrame:
    """Each registered person's figures in each dated match: ``match_id, start_date, person_id, played`` and ``FIGURES``.

    ``played`` tells those who faced or bowled a delivery from those who were
    only dismissed. Every delivery gives a row for its batter, its bowler and
    each person out; these are summed before they are shuffled.
    """
    start = C.as_date(C.first_element(F.col("info.dates")))
    dl = D.deliveries(docs.where(start.isNotNull()), people=True, innings_carry=(), carry=[start.alias("start_date")])
    wides, noballs = C.zero_if_null("wides"), C.zero_if_null("noballs")
    wickets = F.coalesce("wickets_resolved", F.array())
    batter = _share(F.col("batter_id"), True, runs=F.col("batter_runs"), balls_faced=C.flag(wides == 0))
    bowler = _share(
        F.col("bowler_id"), True, balls_bowled=C.flag((wides == 0) & (noballs == 0)),
        runs_conceded=C.zero_if_null("batter_runs") + wides + noballs,
        wickets=F.size(F.filter(wickets, lambda w: C.credited_to_bowler(w["kind"]))),
    )
    out = F.transform(F.filter(wickets, lambda w: C.is_dismissal(w["kind"])), lambda w: _share(w["player_out_id"], False, outs=F.lit(1)))
    shares = dl.select("match_id", "start_date", F.inline(F.concat(F.array(batter, bowler), out))).where(F.col("person_id").isNotNull())
    return shares.groupBy("match_id", "start_date", "person_id").agg(F.max("played").alias("played"), *[F.sum(f).alias(f) for f in FIGURES])


def player_match_features(docs: DataFrame) -> DataFrame:
    """One row per match and person who faced or bowled a delivery in it, with sums over all earlier days.

    ``matches`` counts those in which the person faced or bowled, and
    ``days_since`` the days from the latest of these; it is NULL before the
    first. Matches without a date neither count nor get rows.
    """
    days = player_match_figures(docs).groupBy("person_id", "start_date").agg(
        # NULLs, for matches in which the person was only dismissed, are left out of the list.
        F.collect_list(F.when(F.col("played"), F.col("match_id"))).alias("played_in"), *[F.sum(f).alias(f) for f in FIGURES])
    earlier = Window.partitionBy("person_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.size("played_in") > 0, F.col("start_date"))).over(earlier)
    before = days.select(
        "person_id", "played_in",
        F.coalesce(F.sum(F.size("played_in")).over(earlier), F.lit(0)).cast("bigint").alias("matches"),
        F.date_diff("start_date", latest).alias("days_since"),
        *[F.coalesce(F.sum(f).over(earlier), F.lit(0)).cast("bigint").alias(f) for f in FIGURES],
    )
    return before.select(F.explode("played_in").alias("match_id"), "person_id", "matches", "days_since", *FIGURES)
