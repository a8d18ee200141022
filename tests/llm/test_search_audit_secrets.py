"""Ranked search, filter audit and secret scan against plain versions over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import permutations
from math import floor, log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmart.llm import filter_audit, ranked_search, secret_scan

SCHEMA = "doc_id long, text string, source string, rank int, part string, digest string, n long"
RANKED = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def terms(text):
    return RANKED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus():
    """Random texts in which some words are rare, with copies, odd characters, long and empty texts, and missing ids."""
    draw = np.random.default_rng(11)
    words = [f"{a}{b}" for a in ["an", "bé", "Co", "du", "EN", "日本", "x1"] for b in ["", "fa", "go", "HI", "ka", "lu"]]
    text = lambda n: " ".join(draw.choice(words, n, p=np.arange(42, 0, -1) / 903))
    texts = [text(int(n)) for n in draw.integers(1, 90, 400)]
    texts += [texts[3]] * 150 + [texts[7] + " #x"] * 3 + [None, "", " \n ", "…!?", "one", "A" * 3000, text(9000)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, "p", "d", 5) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[3], "", 1, "p", "d", 5), (None, texts[9], "s1", 1, "p", "d", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def test_ranking_equals_scores_of_all_documents(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_WORDS", 20)
    monkeypatch.setattr(ranked_search, "TREE_COUNTS", 4000)
    texts = [corpus()[i][1] for i in (0, 3, 20, 41, 390)] + ["bé", "unknown words only", None, "", "du du enka x1lu x1lu"]
    items = spark.createDataFrame([(f"q{i}", t, "x") for i, t in enumerate(texts + texts[-1:])], "item_id string, text string, rank string")
    held = [(i, Counter(terms(t))) for i, t, *_ in corpus()]
    held = [(i, c) for i, c in held if c]
    length, df = sum(c.total() for _, c in held), Counter(w for _, c in held for w in c)
    expected = []
    for q, text in enumerate(texts + texts[-1:]):
        scores = []
        for i, c in held:
            penalty = 10 + 90 * c.total() * len(held) // length
            weight = lambda w: floor(1000 * log((2 * len(held) + 2) / (2 * df[w] + 1)))
            total = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * penalty)) for w in set(terms(text)) if c[w])
            if total:
                scores.append((-total, i is None, i))
        expected += [(f"q{q}", r, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1)]
    got = ranked_search.rank_documents(docs, items).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_queries_searched_in_blocks_give_the_same_ranking(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, corpus()[i][1]) for i in range(12)], "item_id int, text string")
    whole = ranked_search.rank_documents(docs, items).collect()
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 900)
    assert sorted(ranked_search.rank_documents(docs, items).collect()) == sorted(whole)


def test_filter_audit_equals_filters_applied_one_by_one(spark, docs):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 500, 3)] + [(3, 0, None), (3, None, 1), (None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = {r.doc_id for r in labels.collect() if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1 and r.doc_id is not None}
    first = {}
    for i, text, *_ in corpus():
        first[text or ""] = min(first.get(text or "", 10**9), 10**9 if i is None else i)
    counts, whole = defaultdict(lambda: [0] * 6), Counter()
    for i, text, source, *_ in corpus():
        words, text, part = WORD.findall(text or ""), text or "", source or ""
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        for order in permutations("ABCDE"):
            left = True
            for step, f in enumerate(order, 1):
                row = counts[part, "".join(order), step]
                gone = left and fails[f]
                row[1] += gone
                row[2] += fails[f] and not left
                row[3] += fails[f] and sum(fails.values()) == 1
                row[4] += gone and i in good
                row[5] += gone and i in toxic
                whole[part, f] += gone
                left = left and not fails[f]
                row[0] += left
    expected = {key: (*row, whole[key[0], key[1][key[2] - 1]]) for key, row in counts.items()}
    got = filter_audit.audit_filters(docs, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def plain_cost(words):
    """The cheapest cut of a value, found by trying every one."""

    def piece(text):
        costs = [secret_scan._character(text)] if len(text) == 1 else []
        if len(text) > 1 and text.lower() in words:
            costs.append(words[text.lower()] + secret_scan._capitals(text))
        if re.fullmatch(r"(19|20)\d\d", text):
            costs.append(log10(200))
        steps = [secret_scan._step(a, b) for a, b in zip(text, text[1:])]
        if steps and all(steps):
            costs.append(log10(len(secret_scan._KEYS)) + log10(6) * (1 + sum(a != b for a, b in zip(steps, steps[1:]))))
        costs += [cheapest(text[:n]) + 1 for n in range(1, len(text) // 2 + 1) if text[:n] * (len(text) // n) == text]
        return min(costs, default=float("inf"))

    @lru_cache(None)
    def cheapest(text):
        return min((cheapest(text[:i]) + piece(text[i:]) for i in range(len(text))), default=0.0)

    return cheapest


def test_guess_cost_is_that_of_the_cheapest_cut():
    words = {"as": 1.1, "sad": 2.0, "dew": 2.2, "was": 1.5}
    guesser, plain = secret_scan.Guesser(words), plain_cost(words)
    draw = np.random.default_rng(13)
    for n in draw.integers(0, 13, 400):
        value = "".join(draw.choice(list("asdweSA12"), n))
        assert guesser.cost(value) == pytest.approx(plain(value)), value
    assert guesser.cost("dew1999dew") == pytest.approx(4.4 + log10(200))
    assert guesser.cost("31.12.1999") == pytest.approx(log10(200) + log10(372))


def test_secrets_keep_their_places(spark):
    # all keys and passwords are made up for the test
    key, number = "AKIA" + "Q7" * 9, "0f" * 14
    texts = [
        f"é日 password = 'hunter2x' and {key} or {number}.",
        "secret: token = abcdefgh\nToken:short\nAPI_KEY=\"a.b/c+d=\"",
        "pwd = kT9$wq!Z#4xv, postgres://me:v8&Rk!2pQz7@db/x",
        "pwd = changeme and passphrase: aaaaaaaaaaaaaaaa",
        "\u017fecret=abcdefgh to\u212aen=abcdefgh AKIA123 " + "abcdef" * 3,
        None,
        "",
        "x" * 70000 + number,
        f"password={'q8Z!' * 3000}",
    ] + ["change me, change me. " * 200] * 3
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "token=abcdefgh", "x"), (1, texts[1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(2)
    assigned = re.compile(secret_scan.ASSIGNED.pattern)
    got = secret_scan.secret_report(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, _ in rows:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[1]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        written = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))
        row = by_id[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == n for _, k, _ in found) for n in range(3))
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(written.split(",")) - {""} <= set(row.spans.split(","))
    assert by_id[2].spans == "guess:6:18,guess:34:45"
    assert by_id[3].spans == "" and by_id[1].n_assign == 1 and by_id[4].spans == ""
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0
    assert secret_scan.scan_secrets(docs.where(F.col("doc_id") == 2)).first().secrets[0].guesses > secret_scan.HARD_TO_GUESS
