"""Documents to flat tables: matches, innings, deliveries and registries.

A match document is one row with nested ``info`` and ``innings`` columns.
Everything here is a narrow transformation of that row: the innings, overs and
deliveries are unnested with ``posexplode`` and higher-order functions, so the
order that lives in array positions is captured without a shuffle, and people
are resolved against the document's own registry map in the same pass (no join).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket as C

PEOPLE = "info.registry.people"

# Delivery columns of the base table, in bronze order.
DELIVERY_FIELDS = (
    "batter",
    "bowler",
    "non_striker",
    "batter_runs",
    "extras",
    "total_runs",
    "byes",
    "legbyes",
    "wides",
    "noballs",
    "penalty",
    "wickets",
)

PERSON_ROLES = ("batter", "bowler", "non_striker", "player_out", "fielder")


def load_time(created_at: _dt.datetime | None = None) -> Column:
    """One timestamp shared by every table of a run (TIMESTAMP_NTZ)."""
    ts = created_at or _dt.datetime.now().replace(microsecond=0)
    return F.lit(ts).cast("timestamp_ntz")


def co_partition(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition documents by match id.

    Unnesting keeps this partitioning, so every later window, aggregate or join
    keyed by match (or by match and innings) runs without another shuffle.
    Documents are compact, so this is the cheapest place to pay the exchange.
    """
    if partitions:
        return docs.repartition(partitions, "match_id")
    return docs.repartition("match_id")


# ---------------------------------------------------------------- matches

def match_info(docs: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """One typed row per document (the bronze ``match_info`` table)."""
    i = F.col("info")
    outcome = i["outcome"]
    officials = i["officials"]
    return docs.select(
        F.col("match_id"),
        i["balls_per_over"].alias("balls_per_over"),
        i["city"].alias("city"),
        C.as_date(C.first_element(i["dates"])).alias("start_date"),
        C.as_date(C.last_element(i["dates"])).alias("end_date"),
        i["event"]["name"].alias("event"),
        i["gender"].alias("gender"),
        i["match_type"].alias("match_type"),
        C.first_element(officials["match_referees"]).alias("match_referee"),
        C.first_element(officials["umpires"]).alias("umpire_01"),
        C.last_element(officials["umpires"]).alias("umpire_02"),
        outcome["winner"].alias("winner"),
        outcome["winner"].alias("winner_awarded"),
        C.first_key(outcome["by"]).alias("win_by"),
        C.last_value(outcome["by"]).alias("win_margin"),
        outcome["result"].alias("result"),
        i["overs"].alias("default_overs"),
        C.player_of_match_name(i["player_of_match"]).alias("player_of_match"),
        C.season_year(i["season"]).alias("season"),
        i["team_type"].alias("team_type"),
        C.first_element(i["teams"]).alias("team_01"),
        F.get(i["teams"], 1).alias("team_02"),
        i["toss"]["winner"].alias("toss_winner"),
        i["toss"]["decision"].alias("toss_decision"),
        i["venue"].alias("venue"),
        load_time(created_at).alias("created_at"),
    )


def registry(docs: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """One (match, name, person id) row per registry entry (bronze ``registry``)."""
    return docs.select(
        "match_id", F.explode(F.col(PEOPLE)).alias("person_name", "person_id")
    ).withColumn("created_at", load_time(created_at))


# ---------------------------------------------------------------- innings

def innings(docs: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """One row per innings that has overs.

    ``inning_num`` is the 1-based array position, so an innings without overs
    is skipped but still uses up its number. ``carry`` are document-level
    columns (aliased) repeated on each innings row.
    """
    exploded = docs.select(
        F.col("match_id"), *carry, F.posexplode(F.col("innings")).alias("_ipos", "_inn")
    ).where(F.col("_inn.overs").isNotNull())
    carried = [c for c in exploded.columns if c not in ("match_id", "_ipos", "_inn")]
    num = (F.col("_ipos") + 1).cast("int")
    return exploded.select(
        "match_id",
        num.alias("inning_num"),
        C.innings_id(F.col("match_id"), num).alias("innings_id"),
        F.col("_inn.team").alias("batting_team"),
        F.col("_inn.declared").alias("declared"),
        F.col("_inn.overs").alias("overs"),
        *carried,
    )


def _resolved_wickets(people: Column, wickets: Column) -> Column:
    """Every wicket entry and fielder with the ids their names resolve to."""
    return F.transform(
        wickets,
        lambda w: F.struct(
            w["kind"].alias("kind"),
            w["player_out"].alias("player_out"),
            C.lookup(people, w["player_out"]).alias("player_out_id"),
            F.transform(
                w["fielders"],
                lambda f: F.struct(f["name"].alias("name"), C.lookup(people, f["name"]).alias("id")),
            ).alias("fielders"),
        ),
    )


def _known(people: Column, name: Column) -> tuple[Column, Column]:
    """(name when the registry resolves it, its id); both NULL otherwise.

    One lookup serves both: a registry entry always carries an id, so a name
    resolves exactly when it is a key.
    """
    pid = C.lookup(people, name)
    return F.when(pid.isNotNull(), name), pid


def deliveries(
    docs: DataFrame,
    *,
    people: bool = False,
    batting_order: bool = False,
    ranked: bool = False,
    carry: Sequence[Column] = (),
    innings_carry: Iterable[str] = ("batting_team", "declared"),
) -> DataFrame:
    """One row per delivery, in document order, with the wickets array kept.

    Columns: ``match_id, inning_num, innings_id, innings_row_id`` (1-based
    position among the innings' deliveries), ``over`` (as given), ``ball``
    (1-based position in the over, wides and no-balls included), the runs and
    extras fields, ``wickets``, the first wicket's ``kind``, ``player_out`` and
    first ``fielder``, the innings columns in ``innings_carry`` and the
    document columns in ``carry``. Overs whose deliveries are empty or NULL give
    no rows.

    With ``people=True`` each role also gets ``<role>_id`` (its value in the
    document's registry, NULL when the name is not a key) and
    ``<role>_name`` (the name when it is a key). ``player_out`` resolves only
    for a first wicket that is not a retirement. ``wickets_resolved`` then
    repeats every wicket entry with ``player_out_id`` and its fielders as
    (name, id) pairs.

    With ``batting_order=True`` (implies ``people``) the batter's position in
    the innings' batting order is added: players are ranked by their first
    appearance at either end (batter before non-striker on a delivery), all
    NULL ids counting as one player. It is computed on the innings row with
    ``array_distinct``, which keeps first occurrences in order, so it needs
    neither a shuffle nor a join.

    With ``ranked=True`` the innings' deliveries are sorted by (over, ball,
    position) inside the innings row and ``over_rank`` gives each delivery's
    0-based place in that order, the order numbering follows; it replaces a
    window (and its sort of every delivery row) with a sort of one small array.

    The higher-order functions only tag each delivery with its over and ball;
    fields and registry lookups are read after the explode, inside the
    generated code of the projection.
    """
    people = people or batting_order
    extra = list(carry)
    if people:
        extra.append(F.col(PEOPLE).alias("_people"))
    inn = innings(docs, extra)
    flat = F.flatten(
        F.transform(
            F.filter(F.col("overs"), lambda o: o["deliveries"].isNotNull()),
            lambda o: F.transform(
                o["deliveries"],
                lambda d, j: F.struct(o["over"].alias("over"), (j + 1).cast("bigint").alias("ball"), d.alias("d")),
            ),
        )
    )
    carried = [c for c in inn.columns if c not in ("match_id", "inning_num", "innings_id", "overs", "_people")]
    inn_cols = list(innings_carry)
    doc_cols = [c for c in carried if c not in ("batting_team", "declared")]
    keys = ["match_id", "inning_num", "innings_id", *inn_cols, *doc_cols]
    staged = inn.select(*keys, *(["_people"] if people else []), flat.alias("_flat"))
    if batting_order:
        # Names in document order of first appearance (a few dozen per
        # innings), then their ids, de-duplicated again: an id's place is the
        # first appearance of any of its spellings, and unresolved names
        # share the place of the first of them.
        names = F.array_distinct(
            F.flatten(F.transform("_flat", lambda x: F.array(x["d"]["batter"], x["d"]["non_striker"])))
        )
        ids = F.array_distinct(F.transform(names, lambda n: C.lookup(F.col("_people"), n)))
        staged = staged.withColumn("_players", ids)
    if ranked:
        # Keep the document position (innings_row_id) and sort on (over, ball, position).
        staged = staged.withColumn(
            "_flat",
            F.array_sort(
                F.transform("_flat", lambda x, k: F.struct(x["over"].alias("over"), x["ball"].alias("ball"),
                                                           k.alias("pos"), x["d"].alias("d")))
            ),
        )
    exploded = staged.select(
        *keys,
        *(["_people"] if people else []),
        *(["_players"] if batting_order else []),
        F.posexplode("_flat").alias("_pos", "_x"),
    )
    d = F.col("_x.d")
    first = F.get(d["wickets"], 0)
    position = F.col("_x.pos") if ranked else F.col("_pos")
    cols = [
        F.col("match_id"),
        F.col("inning_num"),
        F.col("innings_id"),
        (position + 1).cast("bigint").alias("innings_row_id"),
        F.col("_x.over").alias("over"),
        F.col("_x.ball").alias("ball"),
        d["batter"].alias("batter"),
        d["bowler"].alias("bowler"),
        d["non_striker"].alias("non_striker"),
        d["runs"]["batter"].alias("batter_runs"),
        d["runs"]["extras"].alias("extras"),
        d["runs"]["total"].alias("total_runs"),
        d["extras"]["byes"].alias("byes"),
        d["extras"]["legbyes"].alias("legbyes"),
        d["extras"]["wides"].alias("wides"),
        d["extras"]["noballs"].alias("noballs"),
        d["extras"]["penalty"].alias("penalty"),
        d["wickets"].alias("wickets"),
        first["kind"].alias("kind"),
        first["player_out"].alias("player_out"),
        F.get(first["fielders"], 0)["name"].alias("fielder"),
    ]
    if people:
        ppl = F.col("_people")
        out_name = F.when(~C.is_retirement(first["kind"]), first["player_out"])
        for role, name in (
            ("batter", d["batter"]),
            ("bowler", d["bowler"]),
            ("non_striker", d["non_striker"]),
            ("player_out", out_name),
            ("fielder", F.get(first["fielders"], 0)["name"]),
        ):
            known, pid = _known(ppl, name)
            cols += [pid.alias(f"{role}_id"), known.alias(f"{role}_name")]
        cols.append(_resolved_wickets(ppl, d["wickets"]).alias("wickets_resolved"))
    if batting_order:
        cols.append(F.array_position("_players", C.lookup(F.col("_people"), d["batter"])).alias("batting_order"))
    if ranked:
        cols.append(F.col("_pos").cast("bigint").alias("over_rank"))
    cols += [F.col(c) for c in inn_cols + doc_cols]
    return exploded.select(*cols)


def delivery_fanout(dl: DataFrame) -> DataFrame:
    """One row per delivery x wicket x fielder, keeping deliveries without either.

    ``wicket_pos`` and ``fielder_pos`` are the 1-based array positions (NULL
    when there is none), so the fan-out stays deterministic after a shuffle.
    """
    base = [c for c in dl.columns if c not in ("wickets", "kind", "player_out", "fielder")]
    w = dl.select(*base, F.posexplode_outer("wickets").alias("_wpos", "_w"))
    f = w.select(*base, "_wpos", "_w", F.posexplode_outer(F.col("_w.fielders")).alias("_fpos", "_f"))
    return f.select(
        *base,
        F.col("_w.kind").alias("kind"),
        F.col("_w.player_out").alias("player_out"),
        F.col("_f.name").alias("fielder"),
        (F.col("_wpos") + 1).cast("int").alias("wicket_pos"),
        (F.col("_fpos") + 1).cast("int").alias("fielder_pos"),
    )


def bronze_innings(docs: DataFrame, created_at: _dt.datetime | None = None) -> DataFrame:
    """The bronze ``innings`` table: one row per delivery x wicket x fielder."""
    fan = delivery_fanout(deliveries(docs))
    return fan.select(
        F.col("innings_row_id").alias("innings_row_index"),
        "over", "batter", "bowler", "non_striker", "batter_runs", "extras", "total_runs",
        "byes", "legbyes", "wides", "noballs", "penalty", "kind", "player_out", "fielder",
        "match_id", "inning_num", "batting_team", "declared", "innings_id", "ball",
        "wicket_pos", "fielder_pos",
        load_time(created_at).alias("created_at"),
    )


def wicket_entries(dl: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per wicket entry of the given deliveries, with its 1-based position."""
    return dl.select(*keep, F.posexplode("wickets").alias("_wpos", "_w")).select(
        *keep,
        (F.col("_wpos") + 1).cast("int").alias("wicket_pos"),
        F.col("_w.kind").alias("w_kind"),
        F.col("_w.player_out").alias("w_player_out"),
        F.col("_w.fielders").alias("w_fielders"),
    )


def delivery_people(docs: DataFrame) -> DataFrame:
    """Each delivery's six people (five roles here) resolved in its document's registry."""
    dl = deliveries(docs, people=True, innings_carry=())
    return dl.select(
        "match_id", "inning_num", "innings_row_id",
        *[c for role in PERSON_ROLES for c in (F.col(f"{role}_name").alias(role), F.col(f"{role}_id"))],
    )


def dismissal_count(d: Column) -> Column:
    """Wicket entries of a delivery that are dismissals."""
    return F.size(F.filter(F.coalesce(d["wickets"], F.array()), lambda w: C.is_dismissal(w["kind"])))


def legal_ball(d: Column) -> Column:
    """1 for a delivery without wides or no-balls, else NULL."""
    return F.when((C.zero_if_null(d["extras"]["wides"]) == 0) & (C.zero_if_null(d["extras"]["noballs"]) == 0), 1)


def extras_field(name: str):
    """The delivery's extras field ``name``."""
    return lambda d: d["extras"][name]


def array_total(arr: Column, value) -> Column:
    """Sum of ``value`` over an array of deliveries, NULL counting 0."""
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(value(x), F.lit(0)).cast("bigint"))


def all_deliveries(innings: Column) -> Column:
    """The deliveries of all innings in one array, empty when there are none."""
    def listed(items: Column) -> Column:
        return F.filter(items, lambda x: x.isNotNull())

    overs = F.flatten(listed(F.transform(innings, lambda i: i["overs"])))
    return F.coalesce(F.flatten(listed(F.transform(overs, lambda o: o["deliveries"]))), F.array())


def innings_scorecard(docs: DataFrame) -> DataFrame:
    """Team score card per innings with at least one delivery.

    Each figure is an ``aggregate`` over the innings' own deliveries array,
    so the card comes straight from the innings row: nothing is unnested per
    delivery and nothing is shuffled.
    """
    inn = innings(docs)
    dl = F.flatten(
        F.transform(F.filter(F.col("overs"), lambda o: o["deliveries"].isNotNull()), lambda o: o["deliveries"])
    )
    staged = inn.select("match_id", "inning_num", "batting_team", "declared", dl.alias("_dl")).where(
        F.size("_dl") > 0
    )
    return staged.select(
        "match_id", "inning_num", "batting_team",
        array_total(F.col("_dl"), lambda d: d["runs"]["total"]).alias("runs"),
        array_total(F.col("_dl"), dismissal_count).alias("wickets"),
        array_total(F.col("_dl"), legal_ball).alias("legal_balls"),
        array_total(F.col("_dl"), lambda d: d["runs"]["extras"]).alias("extras"),
        *[array_total(F.col("_dl"), extras_field(f)).alias(f) for f in ("byes", "legbyes", "wides", "noballs", "penalty")],
        F.coalesce("declared", F.lit(False)).alias("declared"),
    )
