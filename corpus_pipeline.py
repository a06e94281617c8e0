"""A training corpus from raw documents, in stages: each reads what the one before it wrote.

1. Quality rules: documents that fail them go.
2. Near duplicates: one document of each group stays.
3. Repeated passages: bytes of 100-byte strings that occur earlier go.
4. Mixing: documents are put in an order that keeps each source at its target weight.
5. Packing: every remaining document gets its place in sequences of 1024 tokens, which follow the order of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.best_fit_packing import pack_stretches
from scorebook.llm.inputs import stored
from scorebook.llm.quality_rules import quality_rules
from scorebook.llm.queries import documents, tokenizer
from scorebook.llm.shingle_join import shingle_groups
from scorebook.llm.source_mixing import mix_sources
from scorebook.llm.suffix_dedup import without_repeats

#: Slots of the mix that are packed together: about 16 million characters, which fill some thousand sequences.
STRETCH = 256


def _with_row(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, in place of ids that may be missing or repeated."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    # The whole row is the id, so each document is judged where it is read.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"])
    return quality_rules(rows, id_col="row").where("kept").select("doc_id.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates. Texts without words are no duplicates."""
    rows = _with_row(docs)
    first = shingle_groups(rows, id_col="_row").where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier. ``n_chars`` follows the text."""
    kept = without_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in the order of the mix: file after file, and row after row in each.

    ``mix_slot`` keeps the order for readers that take the files as they come.
    """
    rows = _with_row(docs)
    places = mix_sources(rows, id_col="_row").select(F.col("doc_id").alias("_row"), F.col("slot").alias("_slot"), F.col("place").alias("_place"))
    mixed = rows.join(places, "_row").repartitionByRange("_slot", "_place", "_row")
    return mixed.sortWithinPartitions("_slot", "_place", "_row").select(*docs.columns, F.col("_slot").alias("mix_slot"))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences, which keep the order of the mix."""
    return pack_stretches(docs, tokenizer("byte_bpe_50k.json"), F.floor(F.col("mix_slot") / STRETCH))


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", fresh_passages),
    ("source_mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
