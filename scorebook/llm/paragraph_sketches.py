"""Document fingerprints that tell versions apart: invertible Bloom lookup sketches of a text's paragraphs.

A sketch is a small table of cells. The digest of every paragraph is added to three of them: each cell counts its
digests and keeps their exclusive-or. Subtracting two sketches cancels what the versions share. A cell left with
one digest gives it away; taking that out of its other cells uncovers more, until the sketch is empty and all
differing digests are known. If too many differ for its size, the digests are dealt into small parts with a sketch
each: the work then grows with the text, where one sketch large enough would take its cells times its paragraphs.

Everything is column expressions: the rows stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.inputs import let, texts

#: Cells of a fingerprint. All numbers of cells are multiples of 3.
CELLS = 24
#: Where fingerprints do not suffice: the digests of two texts in one part, on average, and the cells tried for it in turn.
PART, PART_CELLS = 4, (12, 24, 48, 96, 192)
_VERSIONS = {"own": "text", "edited": "edited", "next": "next_text"}


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs; none for a blank text.

    A paragraph ends with its line or sentence, however long the text is. An edit therefore changes the paragraphs
    it touches and no others, and a shortened text is cut like the whole.
    """
    paragraphs = F.filter(F.transform(F.split(text, r"(?<=[.!?\n])"), F.trim), lambda p: p.rlike(r"\S"))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _cell(key: Column, table: Column, width: int) -> Column:
    """The cell of a digest in one of the three tables of ``width`` cells."""
    return F.pmod(F.xxhash64(key, table), F.lit(width)).cast("int") + table * width


def _cells(key: Column, width: int) -> list[Column]:
    return [_cell(key, F.lit(t), width) for t in range(3)]


def _filled(keys: Column, n: Callable[[Column], Column], cells: int) -> Column:
    """An array of ``cells`` cells (n, key, check) with every digest in three of them.

    ``n`` gives what the digest at a place takes off its cells' counts.
    """
    width = cells // 3
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("check"))

    def table(t: int) -> Column:
        placed = F.transform(keys, lambda k, i: F.struct(
            _cell(k, F.lit(t), width).alias("at"), n(i).alias("n"), k.alias("key"), F.xxhash64(k).alias("check")))
        return let(placed, lambda all_: let(all_["at"], lambda taken: F.transform(
            F.sequence(F.lit(t * width), F.lit((t + 1) * width - 1)), lambda j: F.when(F.array_contains(taken, j), F.aggregate(
                all_, empty, lambda a, e: F.when(e["at"] == j, _minus(a, e)).otherwise(a))).otherwise(empty))))

    return F.concat(*map(table, range(3)))


def sketch(keys: Column, cells: int) -> Column:
    """The sketch of a text's digests."""
    return _filled(keys, lambda i: F.lit(-1), cells)


def difference(one: Column, other: Column, cells: int) -> Column:
    """The sketch of one text less that of another, filled at once."""
    return let(F.concat(one, other), lambda both: _filled(both, lambda i: F.when(i < F.size(one), -1).otherwise(1), cells))


def _minus(a: Column, b: Column) -> Column:
    return F.struct((a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check"))


def peeled(difference: Column, cells: int, rounds: int = 12) -> Column:
    """How many digests only the first and only the second of two subtracted sketches holds; NULL if peeling gets stuck."""
    def take_out(left: Column, found: Column) -> Column:
        placed = F.transform(found, lambda p: F.struct(
            F.array(*_cells(p["key"], cells // 3)).alias("at"), p["n"].alias("n"), p["key"].alias("key"), p["check"].alias("check")))
        return let(placed, lambda all_: let(F.flatten(all_["at"]), lambda touched: F.transform(
            left, lambda c, j: F.when(F.array_contains(touched, j), F.aggregate(
                all_, c, lambda a, p: F.when(F.array_contains(p["at"], j), _minus(a, p)).otherwise(a))).otherwise(c))))

    def state(left: Column, first: Column, second: Column, open_: Column) -> Column:
        return F.struct(left.alias("cells"), first.alias("first"), second.alias("second"), open_.alias("open"))

    def peel(s: Column) -> Column:
        single = F.filter(s["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"]))
        return let(F.array_distinct(single), lambda found: F.when(
            F.size(found) == 0, state(s["cells"], s["first"], s["second"], F.lit(False)),
        ).otherwise(state(take_out(s["cells"], found), s["first"] + F.size(F.filter(found, lambda p: p["n"] == 1)),
                          s["second"] + F.size(F.filter(found, lambda p: p["n"] == -1)), F.lit(True))))

    start = state(difference, F.lit(0), F.lit(0), F.lit(True))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), start, lambda s, _: F.when(s["open"], let(s, peel)).otherwise(s),
        lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)),
                         F.struct(s["first"].alias("first"), s["second"].alias("second"))))


def dealt(one: Column, other: Column) -> Column:
    """Two texts' digests, dealt by value into small parts: an array of pairs (one, other).

    Equal digests meet in one part. The digests are dealt in two steps, each into as many heaps as the root of the
    number of parts, so that a long text is not gone through once for every part.
    """
    def heaps(one: Column, other: Column, ways: Column, by) -> Column:
        return F.transform(F.sequence(F.lit(0), ways - 1), lambda h: F.struct(*[
            F.filter(keys, lambda k: F.pmod(by(k), ways) == h).alias(name) for keys, name in ((one, "one"), (other, "other"))]))

    ways = F.greatest(F.ceil(F.sqrt((F.size(one) + F.size(other)) / PART)), F.lit(1)).cast("int")
    return let(ways, lambda w: F.flatten(F.transform(
        heaps(one, other, w, lambda k: k), lambda h: heaps(h["one"], h["other"], w, lambda k: F.shiftright(k, 32)))))


def likeness(one: Column, other: Column, one_sketch: Column, other_sketch: Column) -> Column:
    """The share of paragraphs that two texts have in common (1 for two blank texts).

    ``one`` and ``other`` are their digests. If the fingerprints cannot tell what differs, sketches of small parts of
    the digests do, larger ones where needed. Should the largest fail too, the digests of the part are compared.
    """
    def counts(first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    def in_part(a: Column, b: Column) -> Column:
        plain = counts(F.size(F.array_except(a, b)), F.size(F.array_except(b, a)))
        return F.coalesce(*[peeled(difference(a, b, n), n) for n in PART_CELLS], plain)

    def share(d: Column) -> Column:
        union = F.size(one) + d["second"]
        return F.when(union == 0, 1.0).otherwise((F.size(one) - d["first"]) / union)

    parts = F.aggregate(F.transform(dealt(one, other), lambda p: in_part(p["one"], p["other"])), counts(F.lit(0), F.lit(0)),
                        lambda sums, d: counts(sums["first"] + d["first"], sums["second"] + d["second"]))
    return let(F.coalesce(peeled(F.zip_with(one_sketch, other_sketch, _minus), CELLS), parts), share)


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id, text, next_text``: the text of the next greater id; after the last comes the first.

    Documents are dealt into ranges of ids, and the first of each range is lent to the range before, so one
    shuffle brings every document together with its successor. Rows with one id follow in the order of their
    texts' hashes; a NULL id comes first.
    """
    docs = docs.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.where("doc_id IS NOT NULL").approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts)))
    edges = [float("-inf"), *(cuts or [0.0]), float("inf")]
    ranged = Bucketizer(splits=edges, inputCol="at", outputCol="range").transform(docs).withColumn(
        "rank", F.struct(F.col("doc_id"), F.xxhash64("text")))

    firsts = ranged.groupBy("range").agg(F.min("rank").alias("first"))  # one row per range
    order = Window.orderBy("range")
    firsts = firsts.select("range", "first", F.lag("range").over(order).alias("lent"), F.max("range").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last"))
    placed = ranged.join(F.broadcast(firsts), "range")
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.coalesce("lent", "last").alias("range"), F.lit(1).alias("guest"))
    placed = placed.select("doc_id", "text", "rank", F.inline(F.when(F.col("rank") == F.col("first"), F.array(own, guest)).otherwise(F.array(own))))
    follow = Window.partitionBy("range").orderBy("guest", F.col("rank").asc_nulls_first())
    return placed.withColumn("next_text", F.lead("text").over(follow)).where("guest = 0").select("doc_id", "text", "next_text")


def version_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's fingerprint beside that of an edited version, and how alike they are.

    The edited version replaces the last half of the text's characters by the first as many of the next
    document's (or all, if it has fewer). ``near_edited`` compares the text with it, ``near_next`` with the next
    document. A NULL text counts as empty. Repeated rows keep a row each.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) AS int))"), F.substring(F.col("next_text"), F.lit(1), half))
    rows = with_next(texts(docs, id_col, text_col)).withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[digests(F.col(c)).alias(f"{k}_keys") for k, c in _VERSIONS.items()])
    rows = rows.select("*", *[sketch(F.col(f"{k}_keys"), CELLS).alias(f"{k}_sketch") for k in _VERSIONS])

    def printed(cells: Column) -> Column:
        return F.array_join(F.transform(cells, lambda c: F.concat(F.hex(c["n"].cast("bigint")), F.lit(":"), F.hex(c["key"]))), " ")

    near = {k: likeness(F.col("own_keys"), F.col(f"{k}_keys"), F.col("own_sketch"), F.col(f"{k}_sketch")) for k in ("edited", "next")}
    return rows.select("doc_id", "n_chars", "edited_sha256", printed(F.col("own_sketch")).alias("fingerprint"),
                       printed(F.col("edited_sketch")).alias("edited_fingerprint"),
                       near["edited"].alias("near_edited"), near["next"].alias("near_next"))
