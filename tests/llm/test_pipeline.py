"""The way from raw documents to a training mix, over small documents made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_repeated_and_missing_ids_multiply_nothing(spark, scratch):
    draw = np.random.default_rng(21)
    names = [a + b + c for a in ("ba", "de", "ki", "lo", "mu") for b in ("n", "r", "st", "l") for c in ("a", "o", "en", "i")]
    line = lambda n: " ".join(draw.choice(names, n)).capitalize() + "."
    passage = line(30)
    texts = ["\n".join(line(int(n)) for n in draw.integers(8, 16, 12)) for _ in range(60)]
    texts[7] = texts[7] + "\n" + passage + "\n" + line(9)
    texts[9] = line(12) + "\n\n" + passage + "\n\t" + texts[9]
    rows = [(i, t, "xx", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], rows[9], (None, line(80), "xx", "s1", 1), (100, texts[3], "xx", "s0", 1), (101, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", texts[11][40:180])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) == docs.count() and set(range(60)) <= set(kept) and 100 not in kept
    assert kept[7] == texts[7] and kept[9] == texts[9].replace(passage, "") and kept[11] != texts[11]
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.count() == mix.select("doc_id").distinct().count() > 0
