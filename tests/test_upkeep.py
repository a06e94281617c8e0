"""Stored tables, document versions, checks and player features, against SQL, plain Python and their own laws."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from scorebook.operators.features import player_match_features
from scorebook.sources import tables as T


# ---------------------------------------------------------------- versions

def in_layout(value, kind: pa.DataType):
    """A JSON value as the store's layout holds it."""
    if value is None:
        return None
    if pa.types.is_struct(kind):
        return {f.name: in_layout(value.get(f.name), f.type) for f in kind} if isinstance(value, dict) else None
    if pa.types.is_list(kind):
        return [in_layout(v, kind.value_type) for v in value] if isinstance(value, list) else None
    if pa.types.is_map(kind):
        return [(k, in_layout(v, kind.item_type)) for k, v in value.items()]
    if pa.types.is_string(kind):
        return value if isinstance(value, str) else json.dumps(value)
    return value if isinstance(value, int) else None


def content(doc: dict) -> str:
    named = (doc["info"] or {}).get("player_of_match")
    if named and named.startswith("["):
        doc = doc | {"info": doc["info"] | {"player_of_match": json.dumps(json.loads(named))}}
    return json.dumps({k: doc[k] for k in ("meta", "info", "innings")}, default=str)


# ---------------------------------------------------------------- stored tables


# ---------------------------------------------------------------- checks and features


def test_later_matches_change_no_earlier_features(spark, data_dir):
    docs = T.documents(spark, f"{data_dir}/sf0.01")
    day = F.get("info.dates", 0)
    early = player_match_features(docs.where(day < "2015-06-01"))
    both = player_match_features(docs).join(docs.where(day < "2015-06-01").select("match_id"), "match_id", "left_semi")
    assert early.count() > 0 and early.exceptAll(both).isEmpty() and both.exceptAll(early).isEmpty()
