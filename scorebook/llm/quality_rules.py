"""Quality rules: a table of thresholds compiled into one projection, evaluated in the JVM.

Each rule bounds one measure of a text. The measures (lengths, symbols, stop words, repeated lines and
words) are column expressions, so a scan of the texts is all the work: no shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import SPACES, let, texts


class Rule(NamedTuple):
    """A text passes if ``least <= measure <= most``; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is with for as was on are by this be an it at from or not "
    "der die das und in den von zu mit ist im für auf dem ein eine nicht des sich "
    "le la les et des de du en un une que est pour dans par sur au qui plus "
    "el los las y en del que por con una para es se su al lo como"
).split()

#: Shares are per word, except ``capital_share``, which is per word character.
RULES = (
    Rule("symbols", "symbols_per_word", most=0.3),
    Rule("stop_words", "stop_word_share", least=0.06),
    Rule("capitals", "capital_share", most=0.4),
    Rule("word_length", "mean_word_length", least=2.0, most=15.0),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def repeated_trigram_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the array, first occurrences included.

    Each window becomes one number: the leading bits of its hash, then its position. Sorting the numbers
    brings equal windows together; neighbours that agree in the leading bits are compared word by word.
    """
    def covered(w: Column, bits: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), bits).bitwiseOR(i.cast("bigint")),
        )
        return let(F.sort_array(windows), lambda s: _span(F.sort_array(_repeated(w, s, bits))))

    bits = F.length(F.bin(F.size(words).cast("bigint")))  # enough for any position in the text
    return F.when(F.size(words) >= 4, let(words, lambda w: let(bits, lambda b: covered(w, b)))).otherwise(0).cast("bigint")


def _repeated(w: Column, s: Column, bits: Column) -> Column:
    """Positions of the windows with an equal neighbour in the sorted numbers ``s``."""
    def position(x: Column) -> Column:
        return x.bitwiseXOR(F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)).cast("int")

    def same(x: Column, y: Column) -> Column:
        i, j = position(x), position(y)
        prefix = F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
        return prefix & (w[i] == w[j]) & (w[i + 1] == w[j + 1]) & (w[i + 2] == w[j + 2])

    last = F.size(s) - 1
    twins = F.filter(s, lambda x, k: ((k > 0) & same(x, s[F.greatest(k - 1, F.lit(0))]))
                     | ((k < last) & same(x, s[F.least(k + 1, last)])))
    return F.transform(twins, position)


def _span(positions: Column) -> Column:
    """Words covered by three-word windows at these ascending positions."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(
        positions, start,
        lambda a, p: F.struct((a["words"] + F.least(p - a["last"], F.lit(3))).alias("words"), p.alias("last")),
        lambda a: a["words"],
    )


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """One row per document: its counts and the shares that rules may bound.

    A NULL or blank text has no words; its shares are 0.
    """
    split = texts(docs, id_col, text_col).select(
        "doc_id", "text",
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_trigram_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words))).alias("n_stop_words"),
    )
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_stop_words") / words).alias("stop_word_share"),
        (F.col("n_capitals") / chars).alias("capital_share"),
        (F.col("word_chars") / words).alias("mean_word_length"),
        (F.col("n_dup_lines") / lines).alias("dup_line_share"),
    )


def failed(rules: Sequence[Rule]) -> Column:
    """The names of the rules a row of measures fails, in the table's order."""
    def fails(r: Rule) -> Column:
        bounds = [F.col(r.measure) < r.least] * (r.least is not None) + [F.col(r.measure) > r.most] * (r.most is not None)
        return reduce(Column.__or__, bounds, F.lit(False))

    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules], F.lit(None).cast("string")))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                  most_repeated_percent: int = 50, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's measures, the rules it fails, and whether it is kept.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated_percent`` of them in
    repeated three-word windows. ``kept``: neither that nor any rule of the table failed. One row per input
    row, repeated ids included; a NULL or blank text fails.
    """
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return (
        measures(docs, id_col, text_col)
        .withColumn("base_failed", base)
        .withColumn("failed_rules", failed(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
