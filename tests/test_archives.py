"""Archives, JSON folders and CSV lookups, on files the tests write."""

from __future__ import annotations

import json
import warnings
import zipfile

from pyspark.sql import functions as F

from scorebook.sources import archives as AR
from scorebook.sources import sinks
from scorebook.sources import tables as T


def test_slices_of_archives(spark, tmp_path):
    """Many tasks read one archive; broken ones, unreadable members and repeated names have their own rules."""
    # Made-up members: valid text, text in another encoding, a damaged one, a repeated name and a subfolder.
    with zipfile.ZipFile(tmp_path / "large.zip", "w") as zf:
        for i in range(40):
            zf.writestr(f"{i}.json", json.dumps({"text": f"é {i} " * 500}))
        zf.writestr("latin.json", "é".encode("latin-1"))
        zf.writestr("damaged.json", "spoiled" * 10)
        with warnings.catch_warnings(action="ignore"):
            zf.writestr("7.json", "the later entry")
        zf.writestr("notes/8.json", "{}")
    content = (tmp_path / "large.zip").read_bytes()
    (tmp_path / "large.zip").write_bytes(content.replace(b"spoiled" * 10, b"spoiler" * 10))
    (tmp_path / "broken.zip").write_bytes(content[:5000])
    (tmp_path / "empty.zip").write_bytes(b"")
    (tmp_path / "other.txt").write_text("no archive")
    members = AR.read_archives(spark, str(tmp_path), slice_bytes=20_000)
    rows = members.withColumn("task", F.spark_partition_id()).collect()
    bodies = {r.member_name: r.body for r in rows if r.archive == "large.zip"}
    assert len({r.task for r in rows if r.archive == "large.zip"}) > 5
    assert len(bodies) == len([r for r in rows if r.archive == "large.zip"]) == 43
    assert bodies["7.json"] == "the later entry" and json.loads(bodies["31.json"])["text"].startswith("é 31 ")
    assert [(r.member_name, r.body) for r in rows if r.problem and r.member_name] == [("latin.json", None), ("damaged.json", None)]
    assert sorted(r.archive for r in AR.unreadable_archives(members).collect()) == ["broken.zip", "empty.zip"]
    whole = AR.read_archives(spark, str(tmp_path)).drop("problem")
    assert sorted(map(str, whole.collect())) == sorted(map(str, members.drop("problem").collect()))


def test_arrival_times_come_from_the_listing(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("1.json", "{}")
    known = spark.sql("SELECT 'a.zip' AS archive, timestamp_ntz'2024-05-06 07:08:09.123456' AS landed_at")
    assert str(AR.read_archives(spark, str(tmp_path), known).first().landed_at) == "2024-05-06 07:08:09.123456"
    assert AR.read_archives(spark, str(tmp_path), known.limit(0)).first().landed_at is not None


def test_no_archives(spark, tmp_path):
    assert AR.read_archives(spark, str(tmp_path)).count() == 0


def test_csv_values_and_column_order(spark, tmp_path):
    # Made-up values with everything that CSV files tend to lose.
    values = ['say "hi"', "two\nlines", "cr\r\nlf", " outer ", "a,b", "\\", "é", "unknown", "#x", "", None, '"', "1.0"]
    teams = spark.createDataFrame([(v, "x", v) for v in values], "team_name_map string, league string, team_name string").coalesce(1)
    venues = spark.createDataFrame([(1, "Land", "V", v, None) for v in values], "capacity int, country string, venue string, ground string, city string")
    found = T.csv_lookups(spark, *[sinks.write_csv(df, str(tmp_path / name)) for df, name in ((teams, "t"), (venues, "v"))]).collect()
    kept = sorted(str(v or None) for v in values)
    assert sorted(str(r.name) for r in found if r.lookup == "team") == kept
    assert sorted(str(r.team_name_map) for r in found if r.lookup == "team") == kept
    assert sorted(str(r.ground) for r in found if r.lookup == "venue") == kept
    assert {(r.name, r.city, r.country) for r in found if r.lookup == "venue"} == {("V", None, "Land")}
