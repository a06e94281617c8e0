"""Training texts that hold passages of a benchmark, found by one Aho-Corasick automaton.

Questions and answers are normalised to lower-case words, and every run of ``window`` consecutive words of an item (or
the whole item, if it has fewer) is a pattern. The automaton holds them all and reads each text once, normalised in the
same way. Word positions lead from its matches back to characters of the original text.

A benchmark of more than ``PART_BYTES`` takes one automaton, and one reading of the texts, for each such part of it, so
that a task's memory has a bound whatever the benchmark's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import byte_rows, stored, texts

#: Benchmark text in one automaton: about 250 bytes of memory for each of its bytes.
PART_BYTES = 1 << 19
#: Letters of words, by byte: digits, lower-case letters and all beyond ASCII stay, upper-case ASCII becomes lower-case.
LETTERS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))

SPAN = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
SPAN_DDL = "array<struct<word: bigint, words: bigint, start: bigint, stop: bigint>>"


def automaton(items: list[tuple[str | None, bytes]], window: int) -> ahocorasick.Automaton:
    """Patterns of all items' windows; each gives its number of words and the items that have it."""
    patterns = defaultdict(set)
    for item, text in items:
        words = text.translate(LETTERS).split()
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            patterns[tuple(words[at:at + window])].add(item)
    found = ahocorasick.Automaton()
    for words, having in patterns.items():
        found.add_word(f" {b' '.join(words).decode('latin-1')} ", (len(words), having))
    found.make_automaton()
    return found


def spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Maximal runs of hit words: first word, number of words, and the characters of the text they take."""
    letter = np.frombuffer(text.translate(LETTERS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    # Continuation bytes of UTF-8 start no character.
    character = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    return [{"word": first, "words": end - first, "start": character[edges[2 * first]], "stop": character[edges[2 * end - 1]]}
            for first, end in runs.tolist()]


def _scan(items: list[tuple[str | None, bytes]], window: int, keep_text: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(items, window)
        for batch in batches:
            n_words, names, places = [], batch["items"].to_pylist(), batch["spans"].to_pylist()
            for row, text in enumerate(byte_rows(batch["text"])):
                words = text.translate(LETTERS).split()
                n_words.append(len(words))
                matches = list(found.iter(f" {b' '.join(words).decode('latin-1')} ")) if words and len(found) else ()
                if not matches:
                    continue
                ends = np.cumsum([len(word) + 1 for word in words])  # of words in the normalised text
                hit = np.zeros(len(words), bool)
                for span in places[row]:
                    hit[span["word"]:span["word"] + span["words"]] = True
                having = set(names[row])
                last = np.searchsorted(ends, [end for end, _ in matches]) + 1
                for end, (_, (length, by)) in zip(last.tolist(), matches):
                    hit[end - length:end] = True
                    having |= by
                names[row], places[row] = list(having), spans(text, hit)
            columns = {"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                       "items": pa.array(names, pa.list_(pa.string())), "spans": pa.array(places, pa.list_(SPAN))}
            yield pa.RecordBatch.from_pydict(columns | ({"text": batch["text"]} if keep_text else {}))
    return scan


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Each document's passages that occur in the benchmark.

    Columns: ``doc_id``, ``n_words``, ``items`` (the ids, as text, of benchmark items with a window in the document) and
    ``spans`` (maximal runs of words inside such windows: ``word`` and ``words`` count words, ``start`` and ``stop``
    characters of the text). ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns of theirs play no part. NULL and empty texts have no words and no spans. Repeated documents give a row each,
    repeated items count once, and all items without an id count as one, whose id is NULL.
    """
    given = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("body")).where("body is not null")
    size = given.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = 1 + size // part_bytes
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = texts(docs).withColumn("items", F.array().cast("array<string>")).withColumn("spans", F.array().cast(SPAN_DDL))
    for part in range(parts):
        held = [(r.item, r.body.encode()) for r in given.where(F.pmod(F.xxhash64("body"), F.lit(parts)) == part).collect()]
        more = part + 1 < parts
        ddl = f"doc_id {kind}, n_words bigint, items array<string>, spans {SPAN_DDL}" + (", text string" if more else "")
        out = out.select("doc_id", "text", "items", "spans").mapInArrow(_scan(held, window, more), ddl)
        out = stored(out, "benchmark-overlap") if more else out
    return out
