"""Star schema over the wide table: twelve dimensions and the delivery fact.

Surrogate keys are dense and ordered by the natural key (NULL last). The
members of ten dimensions come from one scan of the wide table and are
numbered together, spread over tasks whatever their number. The fact keeps one
row per delivery: every join is a left join on a null-safe key and the
dimensions hold a NULL member, so every key resolves.

``compat=True`` gives the legacy model instead: person dimensions distinct
on (name, id), ``default_overs`` holding balls per over, and inner joins that
keep only fielded, non-retirement dismissals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators.numbering import grouped_running_sums, surrogate_keys
from scorebook.sources.sinks import settled

PERSON_DIMENSIONS = ("batter", "bowler", "non_striker", "player_out", "fielder")

DIM_MATCH_COLUMNS = (
    "match_id", "start_date", "end_date", "event_ext", "event", "venue", "ground", "city", "country",
    "gender", "match_type", "default_overs", "match_referee", "umpire_01", "umpire_02", "winner",
    "win_by", "win_margin", "result", "player_of_match", "player_of_match_id", "season", "team_01",
    "team_02", "toss_winner", "toss_decision", "is_icc_event", "is_qualifier", "league",
)

FACT_MEASURES = (
    "row_id", "match_row_id", "innings_row_id", "innings_id", "declared", "over", "ball",
    "batter_runs", "extras", "byes", "leg_byes", "wides", "no_ball", "penalty", "runs", "sixes",
    "fours", "wicket",
)

FACT_KEYS = (
    "batter_sk", "bowler_sk", "non_striker_sk", "player_out_sk", "fielder_sk", "batting_team_sk",
    "bowling_team_sk", "inning_sk", "wicket_type_sk", "batting_order_sk", "match_sk",
)


#: The columns that tell a dimension's members apart, in the order of its keys.
MEMBER_COLUMNS = {f"dim_{role}": (f"{role}_id",) for role in PERSON_DIMENSIONS} | {
    "dim_batting_team": ("batting_team",),
    "dim_bowling_team": ("bowling_team",),
    "dim_innings": ("inning_num",),
    "dim_wicket_type": ("wicket_type",),
    "dim_batting_order": ("innings_id", "batter_id", "batting_order"),
}


def member_dimensions(rows: DataFrame, names: Iterable[str] = tuple(MEMBER_COLUMNS), compat: bool = False) -> dict[str, DataFrame]:
    """Dimensions whose members are values of ``rows``, numbered from 1 with NULL last.

    ``GROUPING SETS`` find the members of all of them in one scan, and one
    numbering serves them all: it runs over (dimension, member) and starts
    anew for each dimension. A person has one row with the smallest spelling;
    a NULL id is one member without a name. Under ``compat`` every distinct
    pair of name and id is a member, as in the legacy model.
    """
    sets = {name: (*MEMBER_COLUMNS[name], *([name[4:]] if name[4:] in PERSON_DIMENSIONS else ())) for name in names}
    columns = list(dict.fromkeys(c for key in sets.values() for c in key))
    # grouping_id() has a bit for each column, the first one highest, which is set when a group leaves the column out.
    group = {sum((c not in key) << k for k, c in enumerate(reversed(columns))): name for name, key in sets.items()}
    found = rows.groupingSets([[F.col(c) for c in key] for key in sets.values()], *columns).agg(F.grouping_id().alias("_set"))

    def part(k: int) -> Column:
        values = [F.when(F.col("_set") == bits, F.col(sets[name][k]).cast("string")) for bits, name in group.items() if k < len(sets[name])]
        return F.coalesce(*values, F.lit(None).cast("string"))

    dimension = F.coalesce(*[F.when(F.col("_set") == bits, F.lit(name)) for bits, name in group.items()])
    members = found.select(dimension.alias("dimension"), part(0).alias("first"), part(1).alias("second"), part(2).alias("third"))
    if not compat:
        # Spellings are few by now; taking the smallest of all deliveries would sort these.
        person = F.col("dimension").isin([f"dim_{role}" for role in PERSON_DIMENSIONS])
        key = F.when(~person, F.col("second"))
        members = members.groupBy("dimension", "first", key.alias("key"), "third").agg(F.min("second").alias("second")).drop("key")
    order = [F.col("first").asc_nulls_last(), F.col("second").asc_nulls_last()]
    numbered = settled(grouped_running_sums(members, ["dimension"], order, {"key": F.lit(1)}), "dimension-members")
    return {name: _dimension(numbered.where(F.col("dimension") == name), name) for name in sets}


def _dimension(members: DataFrame, name: str) -> DataFrame:
    """A dimension's own columns from its numbered members."""
    first, key = F.col("first"), F.col("key").cast("bigint")
    what = name[4:]
    if what in PERSON_DIMENSIONS:
        return members.select(key.alias(f"{what}_sk"), F.when(first.isNotNull(), F.col("second")).alias(what), first.alias(f"{what}_id"))
    if name == "dim_innings":
        number = first.cast("int")
        return members.where(first.isNotNull()).select(number.alias("inning_sk"), C.ordinal_label(number).alias("inning"))
    if name == "dim_batting_order":
        return members.select(key.alias("batting_order_sk"), first.alias("innings_id"), F.col("second").alias("batter_id"),
                              F.col("third").cast("bigint").alias("batting_order"))
    dimension = members.select(key.alias(f"{what}_sk"), first.alias(what))
    if name == "dim_wicket_type":
        not_out = members.sparkSession.range(1).select(F.lit(-1).cast("bigint").alias("wicket_type_sk"), F.lit("not out").alias("wicket_type"))
        return dimension.where(first.isNotNull()).unionByName(not_out)
    return dimension


def dim_date(matches: DataFrame) -> DataFrame:
    """One row per day from 1 January of the first match year to 1 January after the last."""
    bounds = matches.agg(
        F.trunc(F.min("start_date"), "year").alias("lo"),
        F.add_months(F.trunc(F.max("start_date"), "year"), 12).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMM").alias("month_name"),
    )


def dim_match_info(matches: DataFrame, compat: bool = False) -> DataFrame:
    """Match dimension from the match attributes of matches that have deliveries.

    ``matches`` holds one row per such match with the wide table's match
    columns plus ``default_overs`` (the overs limit).
    """
    m = matches.select(
        "match_id", "start_date", "end_date",
        F.col("event").alias("event_ext"),
        F.col("event_alias").alias("event"),
        "venue", "ground", "city", "country", "gender", "match_type",
        (F.col("balls_per_over") if compat else F.col("default_overs")).alias("default_overs"),
        "match_referee", "umpire_01", "umpire_02", "winner", "win_by", "win_margin", "result",
        "player_of_match", "player_of_match_id", "season", "team_01", "team_02", "toss_winner",
        "toss_decision", "is_icc_event", "is_qualifier", "league",
    )
    return surrogate_keys(m, "match_sk", [F.col("match_id").asc()])


def dimensions(wide: DataFrame, matches: DataFrame, compat: bool = False) -> dict[str, DataFrame]:
    """The twelve dimensions, by table name; ``wide`` is read once for ten of them."""
    return member_dimensions(wide, compat=compat) | {"dim_date": dim_date(matches), "dim_match_info": dim_match_info(matches, compat)}


def _key_join(fact: DataFrame, dim: DataFrame, on: list[tuple[str, str]], keep: str, compat: bool) -> DataFrame:
    d = dim.select(*[F.col(dc).alias(f"_k_{dc}") for _, dc in on], F.col(keep))
    if compat:
        cond = [fact[fc] == d[f"_k_{dc}"] for fc, dc in on]
        how = "inner"
    else:
        cond = [fact[fc].eqNullSafe(d[f"_k_{dc}"]) for fc, dc in on]
        how = "left"
    return fact.join(d, cond, how).drop(*[f"_k_{dc}" for _, dc in on])


def fact_deliveries(wide: DataFrame, dims: dict[str, DataFrame], compat: bool = False) -> DataFrame:
    """Delivery fact: the measures and the surrogate key of every dimension but the calendar.

    Spark broadcasts those dimensions that are small enough by its own limit,
    which it can tell of stored tables.
    """
    f = wide
    for role in PERSON_DIMENSIONS:
        f = _key_join(f, dims[f"dim_{role}"], [(f"{role}_id", f"{role}_id")], f"{role}_sk", compat)
    f = _key_join(f, dims["dim_batting_team"], [("batting_team", "batting_team")], "batting_team_sk", compat)
    f = _key_join(f, dims["dim_bowling_team"], [("bowling_team", "bowling_team")], "bowling_team_sk", compat)
    if compat:
        f = _key_join(f, dims["dim_innings"], [("inning_num", "inning_sk")], "inning_sk", compat)
        f = _key_join(f, dims["dim_wicket_type"], [("wicket_type", "wicket_type")], "wicket_type_sk", compat)
    else:
        f = f.withColumn("inning_sk", F.col("inning_num"))
        kinds = dims["dim_wicket_type"].where("wicket_type_sk > 0")
        f = _key_join(f, kinds, [("wicket_type", "wicket_type")], "wicket_type_sk", compat)
        f = f.withColumn(
            "wicket_type_sk", F.when(F.col("wicket_type").isNull(), F.lit(-1)).otherwise(F.col("wicket_type_sk"))
        )
    f = _key_join(
        f, dims["dim_batting_order"], [("innings_id", "innings_id"), ("batter_id", "batter_id")],
        "batting_order_sk", compat,
    )
    f = _key_join(f, dims["dim_match_info"], [("match_id", "match_id")], "match_sk", compat)
    return f.select(
        *FACT_MEASURES,
        *[F.col(k).cast("int" if k == "inning_sk" else "bigint").alias(k) for k in FACT_KEYS],
    )


def star_schema(wide: DataFrame, matches: DataFrame, compat: bool = False) -> dict[str, DataFrame]:
    """All thirteen model tables by name (twelve dimensions and ``fact_deliveries``)."""
    dims = dimensions(wide, matches, compat)
    tables = dict(dims)
    tables["fact_deliveries"] = fact_deliveries(wide, dims, compat)
    return tables
