"""Jobs: each takes a session and the folder holding the input tables.

A job reads ``match_docs``, ``match_files``, ``team_map`` and ``venue_map``
from the folder it is given, runs one query or pipeline step, and returns the
result as a DataFrame. Steps that store tables write below the shared
checkpoint folder of the session (``spark.checkpoint.dir``), in a fresh run
folder, and return what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import documents as D
from scorebook.operators import graphs as G
from scorebook.operators import learning as ML
from scorebook.operators import lookups as L
from scorebook.operators import model as M
from scorebook.operators import people as P
from scorebook.operators import reports as R
from scorebook.operators import wide as W
from scorebook.session import checkpoint_root, run_folder
from scorebook.sources import landing as LD
from scorebook.sources import sinks
from scorebook.sources import tables as T

MODEL_NAMESPACE = "model"
WIDE_NAMESPACE = "wide"


def _ns_location(spark: SparkSession, namespace: str) -> str:
    # Namespaces live below the shared folder, one set per application, so a
    # new session never meets table folders that an earlier one left behind.
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/warehouse/{app}/{namespace}.db"


def _namespace(spark: SparkSession, namespace: str) -> str:
    sinks.ensure_namespace(spark, namespace, _ns_location(spark, namespace))
    return namespace


# ---------------------------------------------------------------- bronze

def _own_folder(spark: SparkSession, name: str) -> str:
    """Where this application keeps its one copy of an output, for callers that name no place."""
    return f"{checkpoint_root(spark)}/tables/{spark.sparkContext.applicationId}/{name}"


def bronze_match_info(spark: SparkSession, folder: str, created_at: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Write one typed row per match to ``<out>/match_info``, in place of the previous copy."""
    return sinks.write_parquet(D.match_info(T.documents(spark, folder), created_at), f"{out or _own_folder(spark, 'bronze')}/match_info")


def bronze_innings(spark: SparkSession, folder: str, created_at: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Write one row per delivery, wicket and fielder to ``<out>/innings``, in place of the previous copy."""
    return sinks.write_parquet(D.bronze_innings(T.documents(spark, folder), created_at), f"{out or _own_folder(spark, 'bronze')}/innings")


def bronze_registry(spark: SparkSession, folder: str, created_at: _dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Write one row per registry entry to ``<out>/registry``, in place of the previous copy."""
    return sinks.write_parquet(D.registry(T.documents(spark, folder), created_at), f"{out or _own_folder(spark, 'bronze')}/registry")


def write_bronze(docs: DataFrame, out: str, created_at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write the three bronze tables below ``out`` with one shared load time."""
    ts = created_at or _dt.datetime.now().replace(microsecond=0)
    return {
        "match_info": sinks.write_parquet(D.match_info(docs, ts), f"{out}/match_info"),
        "innings": sinks.write_parquet(D.bronze_innings(docs, ts), f"{out}/innings"),
        "registry": sinks.write_parquet(D.registry(docs, ts), f"{out}/registry"),
    }


def bronze_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every landed document into match_info, innings and registry; one row per table."""
    written = write_bronze(T.documents(spark, folder), run_folder(spark, "bronze"))
    return sinks.row_counts(written)


# ---------------------------------------------------------------- lookups and people

def lookup_check(spark: SparkSession, folder: str) -> DataFrame:
    return L.lookup_check(T.read_table(spark, folder, "team_map"), T.read_table(spark, folder, "venue_map"))


def match_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return L.match_enrichment(T.documents(spark, folder), T.team_lookup(spark, folder), T.venue_lookup(spark, folder))


def delivery_people(spark: SparkSession, folder: str) -> DataFrame:
    return D.delivery_people(T.documents(spark, folder))


def batting_order(spark: SparkSession, folder: str) -> DataFrame:
    return W.batting_order(T.documents(spark, folder))


def delivery_numbering(spark: SparkSession, folder: str) -> DataFrame:
    return W.delivery_numbering(T.documents(spark, folder))


# ---------------------------------------------------------------- wide and model

def _wide(spark: SparkSession, folder: str, compat: bool) -> DataFrame:
    docs = T.documents(spark, folder)
    return W.wide_table(docs, T.team_lookup(spark, folder), T.venue_lookup(spark, folder), compat=compat)


def store_wide(spark: SparkSession, wide: DataFrame, name: str = "cricket") -> DataFrame:
    """Store the wide table as ``wide.<name>``, sorted by ``row_id`` within files."""
    ns = _namespace(spark, WIDE_NAMESPACE)
    return sinks.save_table(wide.sortWithinPartitions("row_id"), ns, name)


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 62-column wide table and store it as ``wide.cricket``."""
    return store_wide(spark, _wide(spark, folder, compat=False))


def wide_table_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table in the legacy layout (fan-out numbering, winner as toss winner), stored as ``wide.cricket_compat``."""
    return store_wide(spark, _wide(spark, folder, compat=True), "cricket_compat")


def _matches(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    docs = W.has_deliveries(T.documents(spark, folder))
    return W.match_attributes(docs, T.team_lookup(spark, folder), T.venue_lookup(spark, folder), compat=compat)


def _lean_wide(spark: SparkSession, folder: str) -> DataFrame:
    docs = T.documents(spark, folder)
    return W.delivery_frame(docs, T.team_lookup(spark, folder), T.venue_lookup(spark, folder), numbered=False)


def build_model(spark: SparkSession, wide: DataFrame, matches: DataFrame, compat: bool = False,
                namespace: str = MODEL_NAMESPACE) -> dict[str, DataFrame]:
    """Build and store the thirteen model tables in ``namespace``; returns the stored tables."""
    ns = _namespace(spark, namespace)
    stored = {name: sinks.save_table(df, ns, name) for name, df in M.dimensions(wide, matches, compat).items()}
    fact = M.fact_deliveries(wide, stored, compat)
    stored["fact_deliveries"] = sinks.save_table(fact, ns, "fact_deliveries")
    return stored


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide table, then the twelve dimensions and the fact; one row per model table."""
    wide = wide_table(spark, folder)
    return sinks.row_counts(build_model(spark, wide, _matches(spark, folder)))


def fact_fielded_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy fact, whose inner joins keep only fielded, non-retirement dismissals."""
    wide = wide_table_compat(spark, folder)
    stored = build_model(spark, wide, _matches(spark, folder, compat=True), compat=True, namespace="model_compat")
    return stored["fact_deliveries"]


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wide = wide_table(spark, folder)
    return build_model(spark, wide, _matches(spark, folder))["fact_deliveries"]


def model_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the model, then write each of its tables to ``<out>/<table>.parquet``, in place of older copies; one row per table."""
    wide = wide_table(spark, folder)
    build_model(spark, wide, _matches(spark, folder))
    return sinks.export_namespace(spark, MODEL_NAMESPACE, out or _own_folder(spark, "export"))


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Build and store one dimension from the smallest rows that hold its members."""
    if name == "dim_match_info":
        df = M.dim_match_info(_matches(spark, folder))
    elif name in ("dim_batting_team", "dim_bowling_team", "dim_innings", "dim_date"):
        innings = W.innings_frame(T.documents(spark, folder), T.team_lookup(spark, folder))
        df = M.dim_date(innings) if name == "dim_date" else M.member_dimensions(innings, [name])[name]
    else:
        df = M.member_dimensions(_lean_wide(spark, folder), [name])[name]
    return sinks.save_table(df, _namespace(spark, MODEL_NAMESPACE), name)


def dim_batter(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_batter")


def dim_bowler(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_bowler")


def dim_non_striker(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_non_striker")


def dim_player_out(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_player_out")


def dim_fielder(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_fielder")


def dim_batting_team(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_batting_team")


def dim_bowling_team(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_bowling_team")


def dim_innings(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_innings")


def dim_wicket_type(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_wicket_type")


def dim_batting_order(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_batting_order")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_date")


def dim_match_info(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_match_info")


# ---------------------------------------------------------------- reports

def innings_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return D.innings_scorecard(T.documents(spark, folder))


def points_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.points_table(T.documents(spark, folder), T.team_lookup(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return R.head_to_head(T.documents(spark, folder), T.team_lookup(spark, folder))


def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    return R.team_season_record(T.documents(spark, folder), T.team_lookup(spark, folder))


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    return R.match_results(T.documents(spark, folder), T.team_lookup(spark, folder))


def winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return R.winning_streaks(T.documents(spark, folder), T.team_lookup(spark, folder))


def venue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.venue_summary(T.documents(spark, folder), T.venue_lookup(spark, folder))


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    return R.toss_impact(T.documents(spark, folder))


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return R.partnerships(T.documents(spark, folder))


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    return R.fall_of_wickets(T.documents(spark, folder))


def over_phase_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.over_phase_rates(T.documents(spark, folder))


def player_of_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.player_of_match_counts(T.documents(spark, folder))


def fielder_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    return R.fielder_dismissals(T.documents(spark, folder))


def batter_vs_bowler(spark: SparkSession, folder: str) -> DataFrame:
    return R.batter_vs_bowler(T.documents(spark, folder))


def top_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_innings_totals(T.documents(spark, folder))


def top_scorers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_scorers_per_season(T.documents(spark, folder))


def batter_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return R.batter_milestones(T.documents(spark, folder))


def rolling_batter_form(spark: SparkSession, folder: str) -> DataFrame:
    return R.rolling_batter_form(T.documents(spark, folder))


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.season_summary(T.documents(spark, folder))


def umpire_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return R.umpire_appearances(T.documents(spark, folder))


def dismissal_kind_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.dismissal_kind_summary(T.documents(spark, folder))


def extras_conceded(spark: SparkSession, folder: str) -> DataFrame:
    return R.extras_conceded(T.documents(spark, folder), T.team_lookup(spark, folder))


def player_identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return R.player_identity_conflicts(T.documents(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_distinct_players(T.documents(spark, folder))


def innings_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.innings_total_quantiles(T.documents(spark, folder))


def frequent_batter_bowler_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.frequent_batter_bowler_pairs(T.documents(spark, folder))


def batting_position_runs(spark: SparkSession, folder: str) -> DataFrame:
    return R.batting_position_runs(T.documents(spark, folder))


def batter_career(spark: SparkSession, folder: str) -> DataFrame:
    return R.batter_career(T.documents(spark, folder))


def bowler_figures(spark: SparkSession, folder: str) -> DataFrame:
    return R.bowler_figures(T.documents(spark, folder))


def unregistered_people(spark: SparkSession, folder: str) -> DataFrame:
    return R.unregistered_people(T.documents(spark, folder))


def league_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.league_mismatch_audit(T.documents(spark, folder), T.team_lookup(spark, folder))


def score_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_consistency_check(T.documents(spark, folder))


def unmapped_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmapped_lookups(
        T.documents(spark, folder), T.read_table(spark, folder, "team_map"), T.read_table(spark, folder, "venue_map")
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_arrivals(T.documents(spark, folder))


# ---------------------------------------------------------------- landing

def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    return LD.archive_scan(T.match_files(spark, folder))


def malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected arrivals, with the reason, to a quarantine table and return it."""
    rejects = LD.malformed_quarantine(LD.document_scan(T.match_files(spark, folder)))
    return sinks.write_parquet(rejects, f"{run_folder(spark, 'landing')}/quarantine")


def landed_store(spark: SparkSession, folder: str, appended_path: str) -> DataFrame:
    """The given store together with the documents appended at ``appended_path``."""
    base = LD.store_layout(T.documents(spark, folder))
    appended = sinks.read_parquet_if_present(spark, appended_path)
    return base if appended is None else base.unionByName(LD.store_layout(appended))


def land_arrivals(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Land ``match_files`` against the store; new documents go to ``<out>/match_docs``."""
    store_path = f"{out}/match_docs"
    return LD.land(
        T.match_files(spark, folder), landed_store(spark, folder, store_path), store_path, f"{out}/quarantine"
    )


def incremental_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the arrived documents of new matches; one row per landed match."""
    return land_arrivals(spark, folder, run_folder(spark, "landing"))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return LD.ignored_corrections(LD.document_scan(T.match_files(spark, folder)), T.documents(spark, folder))


def merge_person_master(spark: SparkSession, docs: DataFrame, state: str) -> DataFrame:
    """Merge the registries of ``docs`` into the person master kept below ``state``."""
    entries_path = f"{state}/entries"
    merged = sinks.read_parquet_if_present(spark, entries_path)
    P.unmerged(P.registry_entries(docs), merged).write.mode("append").parquet(entries_path)
    master = P.person_master(spark.read.parquet(entries_path))
    return sinks.write_parquet(master, f"{state}/master")


def person_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Land the arrivals, then merge every stored registry into the person master."""
    out = run_folder(spark, "people")
    land_arrivals(spark, folder, out)
    return merge_person_master(spark, landed_store(spark, folder, f"{out}/match_docs"), f"{out}/person")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land arrivals, rebuild bronze, wide and model tables, and export the model; one row per export."""
    out = run_folder(spark, "refresh")
    land_arrivals(spark, folder, out)
    docs = landed_store(spark, folder, f"{out}/match_docs")
    write_bronze(docs, f"{out}/bronze")
    teams, venues = T.team_lookup(spark, folder), T.venue_lookup(spark, folder)
    wide = store_wide(spark, W.wide_table(docs, teams, venues))
    matches = W.match_attributes(W.has_deliveries(docs), teams, venues)
    build_model(spark, wide, matches)
    return sinks.export_namespace(spark, MODEL_NAMESPACE, f"{out}/export")


# ---------------------------------------------------------------- graphs

def team_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return G.team_pagerank(T.documents(spark, folder), T.team_lookup(spark, folder))


def player_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.player_components(T.documents(spark, folder))


# ---------------------------------------------------------------- models

def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    return ML.win_probability_model(T.documents(spark, folder), T.team_lookup(spark, folder),
                                    T.venue_lookup(spark, folder))


def wicket_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return ML.wicket_risk_model(T.documents(spark, folder), T.team_lookup(spark, folder))


def first_innings_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ML.first_innings_forecast(T.documents(spark, folder))


def player_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return ML.player_role_clusters(T.documents(spark, folder))
