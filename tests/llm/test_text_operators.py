"""The text operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scorebook.llm import arrow_sequences, best_fit_packing, interpolated_lm, language_id, paragraph_sketches
from scorebook.llm import quality_rules, shingle_join, site_quality, source_mixing, suffix_dedup
from pyspark.sql import functions as F

LINE = "the quick brown fox jumps over the lazy dog and runs through the wide green field before the sun goes down again tonight"
OTHER = "ein kleiner hund und die katze laufen nicht in das haus von der frau mit dem roten hut auf dem weg zu der alten mühle"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, a near copy, NULLs, blanks, a long repetitive one, and an extra column named like ours."""
    rows = [(0, LINE), (1, LINE), (2, LINE.replace("tonight", "today")), (3, None), (4, ""), (5, " \n\t"), (6, OTHER),
            (7, f"{OTHER}\n{LINE}"), (8, "word " * 3000), (9, "three short words"), (10, "Three SHORT words"), (11, "42 | $$$ !!")]
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i else None, "x") for i, t in rows],
                                 "doc_id bigint, text string, source string, node string")


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_rules_count_as_plain_python_does(docs):
    got = rows(quality_rules.quality_rules(docs))
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= {i, i + 1, i + 2} if often[w] > 1 else set()
        assert (got[r.doc_id].n_words, got[r.doc_id].n_repeat_words) == (len(words), len(covered))


def test_good_documents_stay_whole_and_are_not_moved(spark, docs):
    """Made-up texts, one of them good; rows that repeat keep a row each."""
    good = "the fox and the dog run to a field in which they find " + " ".join(f"word{i} of" for i in range(30))
    more = docs.union(spark.createDataFrame([(20, good, None, "y"), (20, good, None, "y"), (None, good, "s", None)], docs.schema))
    kept = corpus_pipeline.good_documents(spark, more, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(more.where(F.col("text") == good).collect(), key=str)
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_near_copies_share_a_group(docs):
    got = {k: r.component_id for k, r in rows(shingle_join.shingle_groups(docs)).items()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11}


@pytest.mark.parametrize("most_in_bundle", [suffix_dedup.MOST_IN_BUNDLE, 1])
def test_repeats_match_a_scan_of_all_windows(docs, most_in_bundle):
    seen, got = set(), rows(suffix_dedup.repeats(docs, most_in_bundle=most_in_bundle))
    for r in docs.orderBy("doc_id").collect():
        text = (r.text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(text[i:i + 100])
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (got[r.doc_id].n_removed, got[r.doc_id].kept_sha256) == (sum(gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("most_in_bundle", [suffix_dedup.MOST_IN_BUNDLE, 1])
def test_repeated_rows_keep_what_occurs_first_in_them(spark, most_in_bundle):
    whole, part = f"{OTHER} {LINE}", f"{LINE[:110]} {OTHER[60:]}"  # made up; they share the first 110 bytes of LINE
    docs = spark.createDataFrame([(0, whole), (0, whole), (1, part), (1, part)], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_removed) for r in suffix_dedup.repeats(docs, most_in_bundle=most_in_bundle).collect())
    assert got == [(0, 0), (0, 0), (1, 110), (1, 110)]


@pytest.mark.parametrize("length", [20, 47, 100])
def test_segments_with_equal_windows_agree_on_a_side(length):
    """Made-up bytes: passages of one text stand in others, some longer than a window and some a byte too short."""
    draw = np.random.default_rng(7)
    source = draw.integers(97, 123, 3000, np.uint8)
    texts = [source] + [np.concatenate([draw.integers(97, 123, 60, np.uint8), source[at:at + length + more], draw.integers(97, 123, 60, np.uint8)])
                        for at, more in zip(range(0, 2800, 70), [0, 1, 30, -1] * 10)]
    data, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    by_window, alike = {}, 0
    for start, stop, anchor, sides in zip(*(x.tolist() for x in suffix_dedup.segments(data, ends, length))):
        for i in range(start, stop - length + 1):
            by_window.setdefault(data[i:i + length].tobytes(), []).append((anchor, sides % (1 << 64)))
    for (anchor, one), *others in by_window.values():
        for other_anchor, other in others:
            assert anchor == other_anchor
            assert one >> 32 == other >> 32 != 0 or one % (1 << 32) == other % (1 << 32) != 0
            alike += 1
    assert alike >= 30


def test_suffix_array_is_sorted():
    text = b"abracadabra aaaa bbb abracadabra"
    assert suffix_dedup.suffix_array(np.frombuffer(text, np.uint8), 40).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("weights, blocks", [
    ({"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}, {"a": 30_000, "b": 30_000, "c": 30_000}),
    ({"a": 0.6, "b": 0.3, "c": 0.0999, "d": 0.0001}, {"a": 9000, "b": 20, "c": 3000, "d": 7}),
    ({f"s{k}": 1 / (k + 1) for k in range(60)}, {f"s{k}": 50 + k * k for k in range(60)}),
])
def test_no_source_is_a_block_away_from_its_share(weights, blocks):
    """Against an ideal mix, in which every source with blocks left flows in proportion to its weight."""
    names = sorted(blocks)
    weight, total = np.array([weights[s] for s in names]), np.array([blocks[s] for s in names], float)
    schedule = source_mixing.fair_schedule(blocks, weights)
    assert sorted(schedule) == sorted((s, b) for s in names for b in range(blocks[s]))
    ideal, done, worst = np.zeros(len(names)), np.zeros(len(names)), 0.0
    for source, block in schedule:
        assert block == done[names.index(source)]
        done[names.index(source)] += 1
        left = 1.0
        while left > 1e-12 and (open_ := total - ideal > 1e-9).any():
            rate = np.where(open_, weight, 0) / weight[open_].sum()
            step = min(left, ((total - ideal)[open_] / rate[open_]).min())
            ideal, left = ideal + step * rate, left - step
        worst = max(worst, np.abs(done - ideal).max())
    assert worst < 1


def test_cut_texts_keep_columns_with_any_name(docs):
    named = docs.select("doc_id", "text", F.lit(1).alias("_id"), F.lit(2).alias("_KEY"), F.lit(3).alias("_starts"), F.lit(4).alias("_stops"))
    cut = suffix_dedup.without_repeats(named)
    got = rows(cut)
    assert cut.columns == named.columns and {tuple(r)[2:] for r in got.values()} == {(1, 2, 3, 4)}
    assert (got[0].text, got[1].text, got[3].text) == (LINE, "", None)


def test_mix_keeps_every_document(docs):
    assert sorted(rows(source_mixing.mix_sources(docs, block_chars=50))) == list(range(12))


def test_tokens_survive_the_round_trip(docs):
    folder = os.environ["TOKENIZER_DIR"]
    path = f"{folder}/word_bpe_49k.json"
    got, at = rows(arrow_sequences.read_documents(arrow_sequences.write_sequences(docs, path, length=16))), 0
    for r in docs.orderBy("doc_id").collect():
        ids = np.array([*Tokenizer.from_file(path).encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[r.doc_id])[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    packed = best_fit_packing.pack(docs, f"{folder}/byte_bpe_50k.json").collect()
    ends = Counter()
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024 and {p.doc_id for p in packed} == set(range(12))


def test_stretches_are_packed_one_after_the_other(spark):
    docs = spark.createDataFrame([(i, "word " * (20 + 400 * (i % 3)), i // 20) for i in range(60)], "doc_id bigint, text string, stretch bigint")
    packed = best_fit_packing.pack_stretches(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", F.col("stretch")).collect()
    held, ends = {}, Counter()
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        held.setdefault(p.sequence_id, set()).add(p.doc_id // 20)
    assert sorted(held) == list(range(len(held))) and max(ends.values()) <= 1024 and len({p.doc_id for p in packed}) == 60
    assert [held[k] for k in sorted(held)] == sorted(held.values(), key=min) and all(len(x) == 1 for x in held.values())


def test_the_corpus_follows_the_mix(spark, monkeypatch):
    """Made-up documents, long ones in one source and short ones in the other: the long ones do not all come first."""
    monkeypatch.setattr(corpus_pipeline, "STRETCH", 1)
    docs = spark.createDataFrame([(i, f"{i} " + "word " * (1000 if i % 5 else 4000), "short" if i % 5 else "long") for i in range(150)],
                                 "doc_id bigint, text string, source string")
    packed = corpus_pipeline.packed_documents(spark, corpus_pipeline.mixed_documents(spark, docs, ""), "").collect()
    half = max(p.sequence_id for p in packed) / 2
    full = Counter(p.sequence_id < half for p in packed if p.length == 1024)
    assert min(full[True], full[False]) > 10


def test_languages_are_told_apart(docs):
    model = language_id.learn(docs.withColumn("lang", F.expr("CASE WHEN doc_id < 2 THEN 'en' WHEN doc_id = 6 THEN 'de' END")))
    got = rows(language_id.identify(docs, model, {"doc_id": F.col("doc_id")}))
    assert [got[k].lang_pred for k in (2, 3, 4, 6, 11)] == ["en", "und", "und", "de", "und"]


def test_no_language_is_found_where_none_was_learned(docs):
    model = language_id.learn(docs.withColumn("lang", F.lit(None).cast("string")))
    got = language_id.identify(docs, model, {"doc_id": F.col("doc_id")}).collect()
    assert [(r.lang_pred, r.score, r.ambiguous) for r in got] == [("und", 0.0, False)] * 12


def test_versions_are_nearer_than_strangers(docs):
    got = rows(paragraph_sketches.version_fingerprints(docs))
    assert got[0].fingerprint == got[1].fingerprint != got[2].fingerprint
    assert got[0].near_next == 1.0 and got[6].n_chars == len(OTHER)


def test_half_a_text_is_recognised_at_any_length(spark):
    """Made-up texts of numbered sentences: half of each stays, so about a third of all sentences is shared."""
    docs = spark.createDataFrame([(i, " ".join(f"Text {i} says {k:04}." for k in range(n))) for i, n in enumerate((12, 100, 600, 1200))],
                                 "doc_id bigint, text string")
    got = rows(paragraph_sketches.version_fingerprints(docs))
    assert all(got[i].near_edited > 0.3 for i in range(4))


def test_likeness_is_the_share_of_common_paragraphs(spark):
    """Made-up digests: pairs that share from none to all, dealt into parts once they differ in more than a fingerprint tells."""
    sizes = [(0, 0, 0), (0, 0, 9), (1, 0, 500), (3, 4, 20), (30, 25, 1), (200, 150, 90), (0, 2, 0), (0, 60, 0)]
    pairs = spark.createDataFrame([(i, a, b, c) for i, (a, b, c) in enumerate(sizes)], "i int, a int, b int, c int").select(
        "i", *[F.expr(f"transform(filter(sequence(1, 1 + c + {n}), x -> x > 1), x -> xxhash64(i, if(x > 1 + c, '{n}', ''), x))").alias(n) for n in "ab"])
    one, other = F.col("a"), F.col("b")
    near = paragraph_sketches.likeness(one, other, *(paragraph_sketches.sketch(k, paragraph_sketches.CELLS) for k in (one, other)))
    parts = F.size(F.filter(paragraph_sketches.dealt(one, other), lambda p: F.size(p["one"]) + F.size(p["other"]) > 40))
    got = pairs.select("i", near.alias("near"), parts.alias("large")).orderBy("i").collect()
    assert [r.near for r in got] == [c / (a + b + c) if a + b + c else 1.0 for a, b, c in sizes]
    assert not any(r.large for r in got)


def test_base_score_counts_exactly(docs):
    got = rows(interpolated_lm.score_texts(docs, F.col("doc_id") == 9, most_frequent=3))
    assert (got[9].n_tokens, got[9].n_known, got[3].n_tokens) == (4, 4, 1)
    assert all(r.score <= 0 and r.base_score < 0 for r in got.values())


def test_scores_are_probabilities(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = spark.createDataFrame([(i, c) for i, c in enumerate(letters * 8)], "doc_id bigint, text string")
    got = rows(interpolated_lm.score_texts(docs, F.lit(False)))
    assert 0.1 < sum(10 ** got[i].score for i in range(26)) <= 1


@pytest.mark.parametrize("most_grams", [interpolated_lm.MOST_GRAMS, 3])
def test_every_gram_has_its_own_count(docs, most_grams):
    grams = {r.gram: (r.n, r.uses) for r in interpolated_lm.gram_counts(docs.select("text", F.expr("CAST(2 * (doc_id % 2) AS INT)").alias("role"))).collect()}
    expected = {}
    for r in docs.collect():
        view = b"\n" * 6 + b" ".join((r.text or "").lower().encode().split()) + b"\n"
        for i in range(7, len(view) + 1):
            n, uses = expected.get(gram := int.from_bytes(view[i - 7:i]), (0, 0))
            expected[gram] = (n + (r.doc_id % 2 == 0), uses + 1)
    assert grams == expected
    looked_up = rows(interpolated_lm.score_texts(docs, F.col("doc_id") == 9, most_grams=most_grams))
    joined = rows(interpolated_lm.score_texts(docs, F.col("doc_id") == 9, most_grams=0))
    assert all(looked_up[i].score == pytest.approx(joined[i].score) for i in range(12))


def test_counts_gathered_in_small_parts(spark, docs):
    """Counts are the same however few n-grams a task holds, and are added up only where they meet."""
    rows_ = docs.coalesce(1).select("text", F.expr("CAST(doc_id % 3 AS INT)").alias("role"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        found = [sorted(interpolated_lm.gram_counts(rows_, gathered).collect()) for gathered in (10, 100, 1 << 22)]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found[0] == found[1] == found[2] and any(r.n > r.back > 0 for r in found[0]) and any(r.uses > r.n for r in found[0])
    plan = interpolated_lm.gram_counts(rows_)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange") < plan.index("MapInArrow")


def test_frequent_grams_are_found_in_tables(spark):
    """Every n-gram has its own chance, one in no table has none, and the frequent ones are in the first table."""
    rng = np.random.default_rng(5)
    grams = np.unique(rng.integers(0, 1 << 56, 3000))
    often = spark.createDataFrame([(int(g), -1.0 - k, 9 if k % 10 == 0 else 0) for k, g in enumerate(grams)], "gram bigint, chance double, level smallint")
    tables = interpolated_lm._tables(often)
    asked = np.concatenate([grams[::-1], grams[:50] + 1, grams[:7]])
    chance, missing = interpolated_lm._looked_up(asked, tables)
    known = {int(g): -1.0 - k for k, g in enumerate(grams)}
    assert chance.tolist() == [known.get(int(g), 0.0) for g in asked]
    assert missing.tolist() == [i for i, g in enumerate(asked) if int(g) not in known]
    assert np.isin(grams[::10], tables[0][0]).mean() > 0.85 and sum(len(held) for held, _ in tables) < 2 * len(grams)


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up documents, two thirds of them good, with labels beside them."""
    rows = [(i, ("good clean words here " if i % 3 else "bad ### junk $$$ ") * 3 + str(i), i % 3 > 0, f"h{i % 2}") for i in range(60)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, good boolean, host string")


@pytest.mark.parametrize("most_rows", [20_000, 30])
def test_quality_is_learned_from_labelled_texts(rated, most_rows):
    classifier, share = site_quality.fit_classifier(rated.drop("good"), rated.select("doc_id", "good"), most_rows=most_rows)
    got = rows(site_quality.site_quality(rated, classifier, share, F.col("host"), F.lit(None).cast("string")))
    assert all(got[i].kept == (i % 3 > 0) for i in range(60))


def test_quality_without_labels_that_differ(rated):
    labels = rated.select("doc_id", "good")
    for some, share in ((labels.limit(0), 0.5), (labels.where("good"), 1.0), (labels.where("NOT good"), 0.0), (labels.withColumn("good", F.lit(None).cast("boolean")), 0.5)):
        classifier, seen = site_quality.fit_classifier(rated, some)
        got = site_quality.site_quality(rated, classifier, seen, F.col("host"), F.col("host")).collect()
        assert classifier is None and seen == share
        assert {(r.evidence, round(r.quality, 3)) for r in got} == {(share, round(share, 3))} and len(got) == 60


def test_sites_shrink_toward_what_is_above(spark):
    """Against the same formulas in plain Python; the same evidence is kept at a good site and dropped at a bad one."""
    rng = np.random.default_rng(3)
    evidence = [(i, host, path, float(rng.beta(8 * level, 8 * (1 - level))))
                for host, path, level, n in (("good", "a", 0.9, 40), ("good", "b", 0.8, 3), ("bad", "a", 0.15, 50), ("bad", "c", 0.3, 2), ("", "", 0.5, 1))
                for i in range(n)]
    evidence = [(k, *e[1:]) for k, e in enumerate([*evidence, (0, "good", "a", 0.5), (0, "bad", "a", 0.5)])]
    got = rows(site_quality.with_sites(spark.createDataFrame(evidence, "doc_id bigint, host string, path string, p double"), 0.5))

    def prior_rows(groups):
        """How many documents the level above counts for; ``groups`` are (n, share of good, share above)."""
        varied = [g for g in groups if g[0] > 1]
        spread = np.mean([(p - above) ** 2 for _, p, above in varied])
        chance = np.mean([above * (1 - above) / n for n, _, above in varied])
        return min(max(np.mean([above * (1 - above) for *_, above in varied]) / max(spread - chance, 1e-6) - 1, 1), 1e4)

    def group(*key):
        found = [e[3] for e in evidence if e[1:1 + len(key)] == key]
        return len(found), np.mean(found)

    overall, hosts, paths = np.mean([e[3] for e in evidence]), {e[1] for e in evidence}, {e[1:3] for e in evidence}
    weight = prior_rows([(*group(h), overall) for h in hosts])
    above = {h: (weight * overall + group(h)[0] * group(h)[1]) / (weight + group(h)[0]) for h in hosts}
    weight = prior_rows([(*group(*p), above[p[0]]) for p in paths])
    site = {p: (weight * above[p[0]] + group(*p)[0] * group(*p)[1]) / (weight + group(*p)[0]) for p in paths}
    for doc_id, host, path, p in evidence:
        odds = p / (1 - p) * site[host, path] / (1 - site[host, path])
        assert got[doc_id].quality == pytest.approx(odds / (1 + odds))
    assert (got[len(evidence) - 2].kept, got[len(evidence) - 1].kept) == (True, False)


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    for found in (quality_rules.quality_rules(none), shingle_join.shingle_groups(none), suffix_dedup.repeats(none),
                  source_mixing.mix_sources(none), paragraph_sketches.version_fingerprints(none),
                  interpolated_lm.score_texts(none, F.lit(False))):
        assert found.count() == 0
