"""Operators on document texts against plain versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obsmart.llm import class_model, decontamination, mixing, quality, simhash, substrings, toxicity
from obsmart.llm import words as W
from obsmart.llm.components import connected_components
from obsmart.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, place int, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus():
    """Random short-word texts with copies, a shared passage, odd white space, and empty rows."""
    draw = np.random.default_rng(1)
    text = lambda n: " ".join(draw.choice(["an", "bé", "Co", "du,", "en", "fa", "go", "hi", "日本"], n))
    passage = text(45)
    texts = [text(int(n)) for n in draw.integers(1, 120, 60)]
    texts += [f"{text(7)}\t{passage}\n\n{text(5)}" for _ in range(6)] + [texts[3]] * 4 + [passage + " " + passage]
    texts += [None, "", " \n ", "x" * 5000, "one", text(6000)]
    return [(i, t, None, None if i % 7 == 0 else f"s{i % 4}", i, 0.5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_cut_from_all_but_the_first(docs, none):
    seen, expected = set(), {}
    for i, text, *_ in corpus():
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = substrings.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert sum(x[1] for x in expected.values()) > 300
    assert substrings.remove_repeated_passages(none).count() == 0


def test_repeated_rows_do_not_remove_themselves(spark):
    text = " ".join(map(str, range(30)))
    rows = substrings.remove_repeated_passages(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [0, 0]


def test_different_texts_with_one_id_are_documents_of_their_own(spark):
    shared, long = " ".join(map(str, range(30))), " ".join(f"w{i}" for i in range(400))
    texts = [(1, f"{long} {shared}"), (1, f"a {shared}"), (1, None), (2, f"{shared} b"), (2, "b"), (2, f"a {shared}")]
    rows = substrings.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.n_words, r.n_removed) for r in rows)
    assert [x[:2] for x in found] == [(1, 0), (1, 31), (1, 430), (2, 1), (2, 31), (2, 31)]
    assert sorted(x[2] for x in found[:3]) == [0, 0, 30]
    assert sorted(x[2] for x in found[3:]) == [0, 30, 31]


def test_common_passage_meets_once_per_batch(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = [f"{passage} end{i}" for i in range(400)]
    batch = pa.record_batch({"doc_id": pa.array(range(400), pa.int64()), "text": texts, "places": [[0]] * 400})
    anchors = pa.Table.from_batches(substrings._anchors(20, 13)(iter([batch]))).to_pandas()
    assert anchors.groupby("anchor")["doc_id"].nunique().max() == 1
    windows = pa.Table.from_batches(substrings._windows(20, 13)(iter([batch]))).to_pandas()
    assert windows.groupby("window")["doc_id"].nunique().max() == 1
    found = substrings.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7))
    assert {r.doc_id: r.n_removed for r in found.collect()} == {i: 25 if i else 0 for i in range(400)}


def test_simhash_groups(docs, none):
    prints = {}
    for i, text, *_ in corpus():
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(none).count() == 0


def test_large_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)
    draw = np.random.default_rng(4)
    # values that agree in their upper bits, so that they all meet in one shard
    values = sorted({int(x) for x in draw.integers(0, 1 << 14, 300)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    group = {v: v for v in values}
    for _ in values:
        before = dict(group)
        for a in values:
            group[a] = min(group[b] for b in values if (a ^ b).bit_count() <= 2)
        if group == before:
            break
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == group


def test_links_hold_across_trees(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 3)
    chain = [(1 << k) - 1 for k in range(40)]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in chain], "fingerprint long"))
    assert {r.root for r in simhash.connected_components(links).collect()} == {0}


def test_index_finds_every_phrase():
    draw = np.random.default_rng(2)
    line = draw.integers(0, 5, 3000)
    index = FMIndex(line, 5)
    phrases = draw.integers(1, 5, (50, 4))
    low, high = index.search(phrases, np.full(50, 4))
    for phrase, a, b in zip(phrases, low, high):
        expected = [i for i in range(len(line) - 3) if (line[i : i + 4] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected


def test_benchmark_text_is_found_and_cut(spark, none):
    rows = [(1, "so A1 b c d e f g h i J! end", 0), (2, "a b c d e f g h i", 0), (3, "x Short-Item y short item", 0), (4, None, 0), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items int")
    items = [(7, "a1 b c d e f g h i j k"), (8, "short item"), (None, "end"), (9, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontamination.contamination_report(docs, bench).collect()}
    assert found == {1: (12, 11, 1), 2: (9, 0, 0), 3: (6, 4, 1), 4: (0, 0, 0), 5: (0, 0, 0)}
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, bench).collect()}
    assert cut == {1: "so ", 2: rows[1][1], 3: "x  y ", 4: None, 5: ""}
    assert decontamination.contamination_report(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination_report(none, bench).count() == 0
    one_id = docs.withColumn("doc_id", F.lit(1))
    apart = decontamination.contamination_report(one_id, bench).collect()
    assert sorted((r.n_words, r.n_hit) for r in apart) == [(0, 0), (0, 0), (6, 4), (9, 0), (12, 11)]


def test_targets_fill_up_to_their_limits(spark, docs, none):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 290, 2.0), ("d", 0, 5.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 370 / 3, "c": 740 / 3, "d": 0})
    sized = docs.withColumn("size", mixing.count_words())
    mixed = mixing.mix_sources(sized).collect()
    assert len(mixed) == docs.count() and all(r.copies <= 3 for r in mixed)
    again = mixing.mix_sources(sized.repartition(3)).collect()
    assert {r.doc_id: r.taken for r in mixed} == {r.doc_id: r.taken for r in again}
    assert mixing.mix_sources(none.withColumn("size", F.lit(1))).count() == 0
    largest = max(r.size for r in mixed)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest / 2
    heavy = sized.where("source = 's1' OR size = 0 OR source = 's2'")
    alone = mixing.mix_sources(heavy, weights=lambda s: s.withColumn("weight", F.when(F.col("source") == "s1", 1000.0).otherwise(1.0)))
    assert alone.agg(F.max("copies")).first()[0] == 3


def test_scores_match_counts(docs, none):
    model, counts = class_model.train(docs.where("doc_id % 3 > 0"))
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text, *_ in corpus()}
    seen = Counter(t for i, found in tokens.items() if i % 3 for t in found)
    size = log10(sum(seen.values()) + len(seen) + 1)
    rows = class_model.score(docs, model, counts).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows} == {i: (len(t), sum(seen[x] > 0 for x in t)) for i, t in tokens.items()}
    for r in rows:
        assert r.base_score == pytest.approx(sum(log10(seen[t] + 1) - size for t in tokens[r.doc_id]))
    model, counts = class_model.train(none)
    assert class_model.score(docs, model, counts).where("n_known > 0").count() == 0


def test_rare_words_join_the_classes_of_their_neighbours(spark):
    # two made-up languages whose words end alike, with more words than start as symbols of their own
    draw = np.random.default_rng(8)
    texts = [" ".join(f"{'ab'[i % 2]}{w}" for w in (1500 * draw.random(40) ** 3).astype(int) + 1000) for i in range(3000)]
    _, words = class_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    of = {r.word: r["class"] for r in words.collect()}
    names = sorted({w for t in texts for w in t.split()})
    hashes = W.hash_words(W.split_words(pa.array([" ".join(names)]))).view(np.int64).tolist()
    assert set(hashes) == set(of) and len(of) > 2 * class_model.OWN_SYMBOLS
    languages = Counter((of[h], name[0]) for h, name in zip(hashes, names))
    assert sum(min(languages[c, "a"], languages[c, "b"]) for c in range(class_model.CLASSES)) < 0.02 * len(names)


def test_rounds_move_frequent_words_to_fitting_classes(spark):
    # made up: verbs and nouns take turns, but the start puts all of them into classes at random
    draw = np.random.default_rng(3)
    texts = [" ".join(f"{'nv'[i % 2]}{draw.integers(300)}" for i in range(60)) for _ in range(1500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    names = sorted({w for t in texts for w in t.split()})
    hashes = W.hash_words(W.split_words(pa.array([" ".join(names)]))).view(np.int64)
    order = np.argsort(hashes)
    vocabulary = class_model.Vocabulary(hashes[order], np.ones(len(names), np.int64))
    start = draw.integers(class_model.CLASSES, size=vocabulary.size)
    seen = class_model._count_neighbours(docs, vocabulary, start)
    before = Counter((start[vocabulary.end] if k == 0 else start[np.flatnonzero(order == names.index(t.split()[k - 1]))[0]]) for t in texts[:50] for k in range(60) if t.split()[k] == "n7")
    alone = class_model._count_neighbours(docs.limit(50), vocabulary, start)[np.flatnonzero(order == names.index("n7"))[0], : class_model.CLASSES]
    assert {c: n for c, n in enumerate(alone.astype(int)) if n} == dict(before)
    assert seen[:, : class_model.CLASSES].sum() == seen[:, class_model.CLASSES :].sum() == 1500 * 61
    of, _ = class_model._settle(docs, vocabulary, start, rounds=8)
    kinds = Counter((c, names[i][0]) for c, i in zip(of.tolist(), order.tolist()))
    assert sum(min(kinds[c, "n"], kinds[c, "v"]) for c in range(class_model.CLASSES)) < 0.05 * len(names)


def test_clustering_parts_two_languages():
    bigrams = np.zeros((8, 8))
    bigrams[:4, :4] = bigrams[4:, 4:] = 10
    of = class_model.cluster(bigrams, classes=2)
    assert len(set(of[:4])) == len(set(of[4:])) == 1 and of[0] != of[4]


def test_junk_is_rejected_without_labels(spark, none):
    # made up: plain sentences, and the same shouted, garnished with symbols, or stuck on a word
    draw = np.random.default_rng(4)
    words = lambda n: ["".join(draw.choice(list("abdeiklnorstu"), 5)) for _ in range(n)]
    good = [" ".join(words(60)) + "." for _ in range(300)]
    junk = [" ".join(w.upper() + "!!" for w in words(40)) for _ in range(20)]
    junk += [" ".join(w + "$$$" for w in words(40)) for _ in range(20)] + [" ".join(words(1) * 40) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate([*good, *junk, None, ""])), "doc_id long, text string")
    kept = {r.doc_id for r in quality.score_quality(rows).where("keep").collect()}
    assert set(range(300)) <= kept
    assert len(kept - set(range(300))) <= 3
    assert quality.score_quality(none).count() == 0


def test_insults_are_recognised_in_texts_held_back(spark, none):
    # made up: a text is toxic if a word in it starts with "grumf"
    draw = np.random.default_rng(5)
    words = lambda n: ["".join(draw.choice(list("abdeiklnorstu"), 4)) for _ in range(n)]
    rows = []
    for i in range(900):
        text = words(int(draw.integers(5, 90)))
        for at in draw.integers(0, len(text), 3 * (i % 3 == 0)):
            text[at] = "grumf" + words(1)[0]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, docs.where("doc_id < 700")).join(docs, "doc_id").where("doc_id >= 700").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95
    assert toxicity.score_toxicity(docs, none.withColumn("toxic", F.lit(1))).where("predicted = 1").count() == 0
