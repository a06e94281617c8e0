"""Column expressions of the cricket domain.

All are built from Spark built-ins, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wicket kinds credited to the bowler (the others are run outs, retirements,
# obstructing the field and similar).
BOWLER_WICKET_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_key(m: Column | str) -> Column:
    """First key of a map in document order; NULL for a NULL or empty map."""
    return F.get(F.map_keys(_c(m)), 0)


def last_value(m: Column | str) -> Column:
    """Last value of a map in document order; NULL for a NULL or empty map."""
    return F.try_element_at(F.map_values(_c(m)), F.lit(-1))


def first_element(a: Column | str) -> Column:
    return F.get(_c(a), 0)


def last_element(a: Column | str) -> Column:
    return F.try_element_at(_c(a), F.lit(-1))


def player_of_match_name(text: Column | str) -> Column:
    """The first name when the text is a JSON list such as ``["A B"]``, else the text."""
    t = _c(text)
    return F.when(F.ltrim(t).startswith("["), F.get_json_object(t, "$[0]")).otherwise(t)


def season_year(season: Column | str) -> Column:
    """Integer before the first '/' of a season such as ``2019/20``; NULL if not a number."""
    return F.substring_index(_c(season), "/", 1).try_cast("bigint")


def as_date(text: Column | str) -> Column:
    return _c(text).try_cast("date")


def is_dismissal(kind: Column | str) -> Column:
    """A wicket kind that counts as a dismissal: present and not a retirement."""
    k = _c(kind)
    return k.isNotNull() & ~F.lower(k).contains("retired")


def is_retirement(kind: Column | str) -> Column:
    return F.coalesce(F.lower(_c(kind)).contains("retired"), F.lit(False))


def credited_to_bowler(kind: Column | str) -> Column:
    return F.coalesce(_c(kind).isin(*BOWLER_WICKET_KINDS), F.lit(False))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise (NULL included)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def six_flag(batter_runs: Column | str) -> Column:
    return flag(_c(batter_runs) >= 6)


def four_flag(batter_runs: Column | str) -> Column:
    return flag(_c(batter_runs) == 4)


def icc_flag(event: Column | str) -> Column:
    return flag(F.lower(_c(event)).contains("icc"))


def qualifier_flag(event: Column | str) -> Column:
    return flag(F.lower(_c(event)).contains("quali"))


def event_alias(event: Column | str) -> Column:
    """World cups (qualifiers included) and the Indian Premier League get short labels."""
    e = _c(event)
    low = F.lower(e)
    return (
        F.when(low.contains("world cup"), F.lit("ICC World Cup"))
        .when(low == "indian premier league", F.lit("IPL"))
        .otherwise(e)
    )


def city_fallback(lookup_city: Column | str, document_city: Column | str) -> Column:
    """The lookup's city unless it is NULL or 'unknown' in any case; then the document's."""
    lc = _c(lookup_city)
    return F.when(lc.isNull() | (F.lower(lc) == "unknown"), _c(document_city)).otherwise(lc)


def bowling_team(batting: Column | str, team_01: Column | str, team_02: Column | str) -> Column:
    """The second team when the batting side is the first team, otherwise the first team."""
    return F.when(_c(batting) == _c(team_01), _c(team_02)).otherwise(_c(team_01))


def ordinal_label(n: Column | str, suffix: str = " Inning") -> Column:
    """English ordinal such as '1st', '2nd', '11th', '21st', followed by a suffix."""
    v = _c(n)
    ending = (
        F.when((v % 100).between(11, 13), F.lit("th"))
        .when(v % 10 == 1, F.lit("st"))
        .when(v % 10 == 2, F.lit("nd"))
        .when(v % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(v.cast("string"), ending, F.lit(suffix))


def innings_id(match_id: Column | str, inning_num: Column | str) -> Column:
    return F.concat(_c(match_id), F.lit("_"), _c(inning_num).cast("string"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_c(c), F.lit(0))


def lookup(people: Column | str, name: Column | str) -> Column:
    """Person id of a name in a per-match registry map; NULL for unknown or NULL names."""
    return F.try_element_at(_c(people), _c(name))
