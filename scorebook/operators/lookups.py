"""Team and venue lookups: validation, canonical names and match enrichment.

The lookups are hand-kept tables of a few hundred rows. They are de-duplicated
(exact repeats count once), checked for conflicting keys, and joined to the
match-level table only, never to deliveries, so the join touches one row per
match. They are stored first, so that Spark knows their size when it decides
whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.sources.sinks import settled

TEAM_COLUMNS = ("league", "team_name", "team_name_map")
VENUE_COLUMNS = ("venue", "ground", "city", "country", "capacity")


class LookupConflictError(ValueError):
    """A lookup key maps to more than one distinct row."""


def lookup_check(team_map: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Keys found on two or more rows, with their row and distinct-row counts.

    ``variants = 1`` means harmless exact repeats; more is a conflict.
    """

    def dupes(df: DataFrame, key: str, cols: tuple[str, ...], name: str) -> DataFrame:
        full = F.struct(*[F.col(c) for c in cols])
        return (
            df.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(full).alias("variants"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), "key", "rows", "variants")
        )

    return dupes(team_map, "team_name", TEAM_COLUMNS, "team").unionByName(
        dupes(venue_map, "venue", VENUE_COLUMNS, "venue")
    )


def _single_valued(df: DataFrame, key: str, cols: tuple[str, ...], on_conflict: str) -> DataFrame:
    if on_conflict == "error":
        distinct = df.select(*cols).distinct()
        bad = distinct.groupBy(key).count().where("count > 1").limit(20).collect()
        if bad:
            keys = ", ".join(repr(r[key]) for r in bad)
            raise LookupConflictError(f"lookup key(s) with conflicting rows: {keys}")
        return distinct
    if on_conflict != "unresolved":
        raise ValueError(f"unknown conflict policy {on_conflict!r}")
    # A conflicting key is treated as not covered by the lookup: one
    # aggregation keeps the keys with a single distinct row.
    others = [c for c in cols if c != key]
    single = df.groupBy(key).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("_n"),
        *[F.min(c).alias(c) for c in others],
    )
    return single.where("_n = 1").select(*cols)


def team_lookup(team_map: DataFrame, on_conflict: str = "unresolved") -> DataFrame:
    """One row per team name: ``team_name, team_name_map, league``.

    ``on_conflict='error'`` stops the job on a name with two distinct rows;
    ``'unresolved'`` (the default) leaves such a name unmapped.
    """
    t = _single_valued(team_map.select(*TEAM_COLUMNS), "team_name", TEAM_COLUMNS, on_conflict)
    return settled(t.select("team_name", "team_name_map", "league"), "team-lookup")


def venue_lookup(venue_map: DataFrame, on_conflict: str = "unresolved") -> DataFrame:
    """One row per venue spelling: ``venue, ground, city, country``."""
    v = _single_valued(venue_map.select(*VENUE_COLUMNS), "venue", VENUE_COLUMNS, on_conflict)
    return settled(v.select("venue", "ground", "city", "country"), "venue-lookup")


def canonical(df: DataFrame, teams: DataFrame, col: str, league: str | None = None) -> DataFrame:
    """Replace team column ``col`` by its canonical name (one hop), keeping unmapped names.

    ``league``, when given, names a new column with the team's league.
    """
    t = teams.select(
        F.col("team_name").alias("_tn"),
        F.col("team_name_map").alias("_tm"),
        F.col("league").alias("_tl"),
    )
    j = df.join(t, df[col] == t["_tn"], "left")
    cols = [F.coalesce(t["_tm"], df[col]).alias(c) if c == col else df[c] for c in df.columns]
    if league:
        cols.append(t["_tl"].alias(league))
    return j.select(*cols)


def team_columns_canonical(df: DataFrame, teams: DataFrame, cols: list[str]) -> DataFrame:
    """Canonicalise several team columns in place, keeping the column order."""
    for c in cols:
        df = canonical(df, teams, c)
    return df


def match_enrichment(docs: DataFrame, teams: DataFrame, venues: DataFrame) -> DataFrame:
    """Canonical teams, league, venue details and event labels, one row per document."""
    info = F.col("info")
    base = docs.select(
        "match_id",
        C.first_element(info["teams"]).alias("team_01"),
        F.get(info["teams"], 1).alias("team_02"),
        info["outcome"]["winner"].alias("winner"),
        info["toss"]["winner"].alias("toss_winner"),
        info["venue"].alias("venue"),
        info["city"].alias("_doc_city"),
        info["event"]["name"].alias("event"),
    )
    with_league = canonical(base, teams, "team_01", league="league")
    m = team_columns_canonical(with_league, teams, ["team_02", "winner", "toss_winner"])
    v = venues.select(
        F.col("venue").alias("_v"), F.col("ground"), F.col("city").alias("_lk_city"), F.col("country")
    )
    j = m.join(v, m["venue"] == v["_v"], "left")
    return j.select(
        "match_id", "team_01", "team_02", "winner", "toss_winner", "league", "venue", "ground",
        C.city_fallback(F.col("_lk_city"), F.col("_doc_city")).alias("city"),
        "country", "event",
        C.event_alias(F.col("event")).alias("event_alias"),
        C.icc_flag(F.col("event")).alias("is_icc_event"),
        C.qualifier_flag(F.col("event")).alias("is_qualifier"),
    )


__all__ = [
    "LookupConflictError",
    "canonical",
    "lookup_check",
    "match_enrichment",
    "team_columns_canonical",
    "team_lookup",
    "venue_lookup",
]
