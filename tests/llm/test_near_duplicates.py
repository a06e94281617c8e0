"""Groups of near duplicates against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np

from scorebook.llm.shingle_join import _close, long_parity, parity, shingle_groups, shingles
from scorebook.operators.graphs import connected_components


def _texts() -> list[str | None]:
    """Invented texts: chains of edits, copies, strangers that share a long passage, and odd ones."""
    draw = random.Random(7)

    def words(n: int) -> list[str]:
        return [f"w{draw.randrange(5000)}" for _ in range(n)]

    found: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three"]
    for size in (12, 60, 400, 3000):
        text = words(size)
        for _ in range(12):  # each differs a little from the one before, so the ends of a chain are no copies
            found.append(" ".join(text))
            text = list(text)
            text[draw.randrange(size)] = "edited"
    passage = words(60)
    found += [" ".join(passage + words(draw.randrange(4, 40))) for _ in range(60)]
    return found + found[10:20]


def _by_all_pairs(texts: list[str | None]) -> dict[int, int]:
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_groups_equal_those_of_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in shingle_groups(docs).collect()} == _by_all_pairs(texts)


def test_parities_differ_in_no_more_bits_than_sets_do():
    texts = [t.encode() for t in _texts() if t]
    for one, other in zip(texts, texts[1:]):
        one, other = shingles(one), shingles(other)
        bits = np.unpackbits((parity(one) ^ parity(other)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(one, other))


def test_long_sets_that_share_half_are_told_apart_by_their_parities(spark):
    draw = np.random.default_rng(3)  # invented sets of 6,000 and 9,000 hashes
    one, other = draw.integers(0, 1 << 63, (2, 6000)).astype(np.uint64)
    half, near = np.append(one[:3000], other[:3000]), np.append(one[:5500], other[:3500])
    most = 12000 * 2 // 7
    assert np.unpackbits((parity(one) ^ parity(half)).view(np.uint8)).sum() <= most  # too few bits for such sets
    sets = {1: one, 2: half, 3: np.append(one[:5500], other[:500]), 4: near, 5: one[:50]}
    rows = [(k, None if (bits := long_parity(s)) is None else bits.tolist()) for k, s in sets.items()]
    parities = spark.createDataFrame(rows, "node bigint, long_parity array<bigint>")
    pairs = spark.createDataFrame([(1, k, 9, m) for k, m in ((2, most), (3, most), (4, 4000), (5, most))], "a bigint, b bigint, n bigint, most bigint")
    assert sorted(r.b for r in _close(pairs, parities).collect()) == [3, 4, 5]


def test_components_of_chains_stars_and_rings(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (201, 200)] + [(302, 300), (302, 301)]
    nodes = sorted({n for e in edges for n in e} | {999})
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"), spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.label for r in found.collect()} == {n: 1 if n <= 40 else n if n == 999 else n // 100 * 100 for n in nodes}
