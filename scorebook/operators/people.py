"""Person master: one row per person id across every merged registry.

The durable state is the set of merged registry entries (match, name, id,
match date). A merge appends only entries of documents not merged before
(an anti-join on match and name), so merging the same input twice adds
nothing; the master is then an aggregate over the entries, which inserts new
ids and updates names and dates of known ones in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket as C
from scorebook.operators import documents as D


def registry_entries(docs: DataFrame) -> DataFrame:
    """``match_id, person_name, person_id, start_date`` for every registry entry."""
    start = C.as_date(C.first_element(F.col("info.dates")))
    return docs.select(
        "match_id", start.alias("start_date"), F.explode(F.col(D.PEOPLE)).alias("person_name", "person_id")
    ).select("match_id", "person_name", "person_id", "start_date")


def unmerged(entries: DataFrame, merged: DataFrame | None) -> DataFrame:
    """Entries whose (match, name) has not been merged yet."""
    if merged is None:
        return entries
    return entries.join(merged.select("match_id", "person_name"), ["match_id", "person_name"], "left_anti")


def person_master(entries: DataFrame) -> DataFrame:
    """One row per person id.

    ``latest_name`` is the spelling of the entry with the largest start date
    (NULL lowest), then the largest match id, then the smallest name;
    ``first_seen``/``last_seen`` ignore NULL dates; ``matches`` counts documents.
    """
    key = F.struct(F.col("start_date").isNotNull().alias("_has"), "start_date", "match_id")
    # Smallest name per (id, key) first, then the name of the largest key.
    per_key = entries.groupBy("person_id", key.alias("_key")).agg(F.min("person_name").alias("_name"))
    latest = per_key.groupBy("person_id").agg(F.max_by("_name", "_key").alias("latest_name"))
    spans = entries.groupBy("person_id").agg(
        F.min("start_date").alias("first_seen"),
        F.max("start_date").alias("last_seen"),
        F.count_distinct("match_id").alias("matches"),
    )
    return latest.join(spans, "person_id").select("person_id", "latest_name", "first_seen", "last_seen", "matches")
