"""Reading the input tables of a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import lookups as L

TABLES = ("match_docs", "match_files", "team_map", "venue_map")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed store of match documents (one nested row per match).

    A document unnests into hundreds of deliveries, so its bytes say little
    about the work it brings. A store of fewer file splits than the cluster
    has cores is dealt out to all of them; a larger one is read as it lies.
    """
    docs = read_table(spark, folder, "match_docs")
    cores = spark.sparkContext.defaultParallelism
    return docs.repartition(2 * cores) if docs.rdd.getNumPartitions() < cores else docs


def match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw members of arrived archives (one row per member listing)."""
    return read_table(spark, folder, "match_files")


def team_lookup(spark: SparkSession, folder: str, on_conflict: str = "unresolved") -> DataFrame:
    return L.team_lookup(read_table(spark, folder, "team_map"), on_conflict)


def venue_lookup(spark: SparkSession, folder: str, on_conflict: str = "unresolved") -> DataFrame:
    return L.venue_lookup(read_table(spark, folder, "venue_map"), on_conflict)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Columns of a CSV file, picked by the names in its header line; all values are text.

    Quotes are doubled within quoted values, which keep line breaks and outer
    spaces. Empty text is NULL. Other columns of the file are ignored.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.options(**options).csv(path).select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def csv_lookups(spark: SparkSession, team_path: str, venue_path: str) -> DataFrame:
    """The team and venue lookups kept as CSV files, one under the other; ``lookup`` tells them apart."""
    teams = read_csv(spark, team_path, ["team_name", "league", "team_name_map"]).withColumnRenamed("team_name", "name")
    venues = read_csv(spark, venue_path, ["venue", "ground", "city", "country"]).withColumnRenamed("venue", "name")
    both = teams.withColumn("lookup", F.lit("team")).unionByName(venues.withColumn("lookup", F.lit("venue")), allowMissingColumns=True)
    return both.select("lookup", "name", "league", "team_name_map", "ground", "city", "country")


def register_views(spark: SparkSession, paths: dict[str, str]) -> None:
    """Expose stored Parquet tables as temporary views; a view already defined is replaced."""
    for name, path in paths.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
