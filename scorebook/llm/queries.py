"""The text operators over the tables of a folder, with production settings: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm import (
    arrow_sequences,
    benchmark_overlap,
    best_fit_packing,
    interpolated_lm,
    language_id,
    paragraph_sketches,
    shingle_join,
    site_quality,
    source_mixing,
    suffix_dedup,
)
from scorebook.llm import quality_rules as rules


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hashed_fold(folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` by the crc32 of the document's id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good, by their text and by the source and language they come from.

    Good labelled documents are those of quality that are not toxic. A document's source is its host, and its
    language the path there.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    classifier, share = site_quality.fit_classifier(docs, good)
    return site_quality.site_quality(docs, classifier, share, F.col("source"), F.col("lang"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with their measures."""
    return rules.quality_rules(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents that name theirs."""
    docs = documents(spark, folder)
    held_out = F.coalesce(hashed_fold(4) == 2, F.lit(False))
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a language model of four fifths of them."""
    return interpolated_lm.score_texts(documents(spark, folder), hashed_fold(5) == 1)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents so that sources keep their target weights."""
    return source_mixing.mix_sources(documents(spark, folder)).orderBy("slot", "place", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return best_fit_packing.pack(documents(spark, folder), tokenizer("byte_bpe_50k.json"))


def version_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near an edited version and the next document come to it."""
    return paragraph_sketches.version_fingerprints(documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, similarity of 0.75 or more."""
    return shingle_join.shingle_groups(documents(spark, folder))


def arrow_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as Arrow sequences and list the documents read back from them."""
    files = arrow_sequences.write_sequences(documents(spark, folder), tokenizer("word_bpe_49k.json"))
    return arrow_sequences.read_documents(files)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier."""
    return suffix_dedup.repeats(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, how many words those take, and from which items."""
    found = benchmark_overlap.benchmark_overlap(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("items") > 0).alias("contaminated"),
                        F.transform("spans", lambda s: F.struct(s["start"], s["stop"])).alias("spans"))
