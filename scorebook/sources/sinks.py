"""Writing tables: Parquet datasets, CSV files, namespaced tables and exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.session import run_folder


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` (replacing an older copy) and return the stored rows."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def settled(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, computed once and stored below the shared checkpoint folder.

    Spark knows how many bytes a stored table has and broadcasts it in joins only if these are few.
    """
    return write_parquet(df, run_folder(df.sparkSession, label))


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as new UTF-8 CSV files with a header line, which ``tables.read_csv`` reads back unchanged."""
    df.write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist yet."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def save_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Replace ``namespace.name`` with ``df`` (stored as Parquet) and return the stored table."""
    full = f"`{namespace}`.`{name}`"
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    return df.sparkSession.table(full)


def stored_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the permanent tables of a namespace; temporary views are left out."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for each table, as one lazy union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def export_namespace(spark: SparkSession, namespace: str, folder: str) -> DataFrame:
    """Write every table of ``namespace`` to ``<folder>/<table>.parquet``; one row per table."""
    written = {}
    for name in stored_tables(spark, namespace):
        path = f"{folder.rstrip('/')}/{name}.parquet"
        written[name] = write_parquet(spark.table(f"`{namespace}`.`{name}`"), path)
    return row_counts(written)

