"""Benchmark passages, hard negatives and manifests against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.llm.benchmark_overlap import benchmark_overlap
from scorebook.llm.hard_negatives import hard_negatives
from scorebook.llm.merkle_manifest import folded_root, manifest, row_digest

QUESTION = "Which of the seven rivers that cross the old town flows north, and who built its first bridge?"
ANSWER = "Élan 42!"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def items(spark):
    """Items with a repeated row, a NULL id, texts without words, and columns named like the operator's own."""
    rows = [(1, QUESTION), (1, QUESTION), (2, ANSWER), (3, None), (4, " ?! "), (None, "unnamed item of six short words")]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "item_id bigint, text string, body string, item int")


TEXTS = [
    f"Intro.\n{QUESTION.upper()} Outro.", " ".join(QUESTION.split()[2:13]), " ".join(QUESTION.split()[:9]), "the élan -- 42 of it",
    "relan 42", None, "", "\n", "An unnamed item, of six short words; again: unnamed item of six short words", f"{QUESTION} {QUESTION}",
    "filler " * 200_000 + ANSWER,
]


@pytest.mark.parametrize("part_bytes", [1 << 19, 40])
def test_passages_match_a_scan_of_all_windows(spark, items, part_bytes):
    rows = [(i // 2, t, "x") for i, t in enumerate(TEXTS * 2)]  # ids repeat, with other texts
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, items string")
    windows = {}
    for item in items.collect():
        told = words(item.text)
        for k in range(max(len(told) - 10, 0) + 1 if told else 0):
            windows.setdefault(tuple(told[k:k + 10]), set()).add(item.item_id)
    want = []
    for doc_id, text, _ in rows:
        told, hit, having = words(text), set(), set()
        for window, by in windows.items():
            for k in range(len(told) - len(window) + 1):
                if told[k] == window[0] and tuple(told[k:k + len(window)]) == window:
                    having |= by
                    hit |= set(range(k, k + len(window)))
        want.append((doc_id, len(told), len(hit), sorted(map(str, having)), [told[k] for k in sorted(hit)]))
    got = []
    for r in benchmark_overlap(docs, items, part_bytes=part_bytes).join(docs.select("doc_id", "text"), "doc_id").collect():
        marked = [w for s in r.spans for w in words((r.text or "")[s.start:s.stop])]
        got.append((r.doc_id, r.n_words, sum(s.words for s in r.spans), sorted(map(str, r["items"])), marked))
    assert all(row in got for row in want)


def test_no_benchmark_and_no_texts(spark, items):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id bigint, text string")
    only = benchmark_overlap(docs, items.limit(0)).first()
    assert (only.n_words, only["items"], only.spans) == (18, [], [])
    assert benchmark_overlap(docs.limit(0), items).count() == 0


def nearest(rows, k_positive, k_negative):
    """Hard negatives by scoring every pair."""
    out = []
    for a in (r for r in rows if r[0] % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows if r[0] != a[0])
        for minus, positive, _ in [s for s in scored if s[2] == a[1]][:k_positive]:
            fits = [s for s in scored if s[2] != a[1] and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:k_negative]
            out += [(a[0], positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("dims, anchors_at_once", [(3, 1000), (70, 7)])
def test_hard_negatives_match_scoring_all_pairs(spark, dims, anchors_at_once):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, dims))
    vectors = [(i, int(i % 4), (centres[i % 4] * 0.6 + centres[i % 3] * 0.5 + rng.standard_normal(dims) * 0.4).tolist()) for i in range(300)]
    vectors += [(300 + i, i % 2, vectors[0][2]) for i in range(40)]  # many ties
    whole = [(i, label, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, label, v in vectors]
    odd = [(1000, None, vectors[0][2]), (1005, 1, None), (1010, 1, [float("nan")] * dims), (1015, 1, [None] * dims), (1020, 1, [float("inf")] * dims)]
    table = spark.createDataFrame([(*v, "x") for v in vectors + vectors[:20] + odd], "vec_id bigint, label int, embedding array<float>, vector string")
    got = hard_negatives(table, F.col("vec_id") % 5 == 0, anchors_at_once=anchors_at_once)
    want = nearest(whole, 5, 3)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [1.0]), (1, 2, [0.9]), (5, 3, [])], "vec_id bigint, label int, embedding array<float>")
    for some in (table, table.limit(0)):
        assert hard_negatives(some, F.col("vec_id") % 5 == 0).count() == 0


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([joined(out[-1][k:k + 3]) for k in range(0, len(out[-1]), 3)])
    return out


def test_manifest_matches_trees_built_in_memory(spark):
    """Groups of one row, of one block, of a full block and of several, with NULLs, a repeated row and a clashing column."""
    sizes = {None: 4, "": 1, "a": 2187, "b": 2188, "é": 5000, "z": 7}
    rows = [(i, group, None if i % 5 == 0 else f"text\n{i} é") for group, n in sizes.items() for i in range(n)] + [(3, "z", "text\n3 é"), (None, "z", None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, part string, body string, tree string")
    digest = row_digest([F.col("id"), F.col("part"), F.col("body")])
    copy = row_digest([F.col("id"), F.col("part"), F.replace("body", F.lit("\n"), F.lit(""))])
    found = manifest(table, digest, F.col("part"), F.col("id"), {"id": F.col("id"), "part": F.col("part"), "copy": copy})
    got = found.select("*", folded_root(F.col("leaf"), F.col("proof"), F.col("turns")).alias("own"),
                       folded_root(F.col("copy"), F.col("proof"), F.col("turns")).alias("changed")).collect()

    def leaf(row):
        return joined("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    by_name = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names}
    trees = {n: levels([leaf(r) for r in by_name[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    want = []
    for place, name in enumerate(names):
        for k, row in enumerate(by_name[name]):
            proof = []
            for tree, at in ((trees[name], k), (top, place)):
                for level in tree[:-1]:
                    run = level[at // 3 * 3:at // 3 * 3 + 3]
                    proof += run[:at % 3] + run[at % 3 + 1:]
                    at //= 3
            want.append((str(row[0]), str(name), leaf(row), trees[name][-1][0], "".join(proof)))
    assert sorted((str(r.id), str(r.part), r.leaf, r.subroot, r.proof) for r in got) == sorted(want)
    root = top[-1][0]
    assert {r.root for r in got} == {r.own for r in got} == {root}
    assert all((r.changed == root) == (r.copy == r.leaf) for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "only")], "id bigint, part string")
    for some in (table, table.limit(0)):
        got = manifest(some, row_digest([F.col("id")]), F.col("part"), F.col("id"), {"id": F.col("id")}).collect()
        assert [(r.leaf == r.root == r.subroot, r.proof, r.turns) for r in got] == [(True, "", "")] * some.count()
