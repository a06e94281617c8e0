"""Landing laws: first copy wins, reruns add nothing, rejects carry their reason."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorebook.operators import people as P
from scorebook.sources import sinks
from scorebook.sources import tables as T


def test_person_master_merge_is_idempotent(spark, data_dir, tmp_path):
    docs = T.documents(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "entries")
    for _ in range(2):
        merged = sinks.read_parquet_if_present(spark, path)
        P.unmerged(P.registry_entries(docs), merged).write.mode("append").parquet(path)
    entries = spark.read.parquet(path)
    assert entries.count() == P.registry_entries(docs).count()
    master = P.person_master(entries)
    assert master.count() == entries.select("person_id").distinct().count()
    assert master.agg(F.sum("matches")).first()[0] == entries.select("match_id", "person_id").distinct().count()
