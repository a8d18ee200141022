"""Archives, vector search and tool calls over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import json

import numpy as np
from pyspark.sql import functions as F

from obsmart.llm import neighbours, tool_calls, warc


def test_pages_come_back_from_archives(spark, scratch):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(i, "http://a\r\nb", f"é{i % 50}" + fake * (i % 50)) for i in range(200)]
    pages += [(None, None, None), (300, "", ""), (300, "", "")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
        rows = warc.read_warc(spark, f"{scratch}/a", warc.page_facts).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = []
    for i, _, html in pages:
        raw = (html or "").encode()
        again = len(raw) >= 1000 and i < 150
        expected.append((i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", 150 + i % 50 if again else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_neighbours_are_exact_without_relaxation(spark):
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((900, 8)).round(1)
    vectors[5] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), relaxation=1.0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    held = vectors.astype(np.float32).astype(float)
    for q in range(0, 900, 50):
        far = np.sqrt(((held - held[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        assert [found[q][k] for k in range(1, 11)] == np.lexsort((np.arange(900), far))[:10].tolist()
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_relaxed_search_over_many_shards_finds_nine_in_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1000)
    draw = np.random.default_rng(8)
    vectors = (draw.standard_normal((40, 24))[draw.integers(0, 40, 6000)] + draw.standard_normal((6000, 24)) / 2).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    assert len(found) == 60 * 10
    held, hits = vectors.astype(float), 0
    for q in range(0, 6000, 100):
        far = np.sqrt(((held - held[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chat: the call "b" uses the result of "a", which is answered late; "x" and "y" wait for each other
    call = lambda i, arguments, name="add": {"id": i, "name": name, "arguments": arguments}
    ref = lambda i: json.dumps({"n": {"$ref": i}})
    rows = [
        (1, 0, None, [call("b", ref("a")), call("a", '{"n": 1, "m": "é"}')], None),
        (1, 1, "two", None, "b"),
        (1, 2, "one", None, "a"),
        (1, 3, "again", None, "a"),
        (1, 4, None, [call("x", ref("y")), call("y", ref("x")), call("z", ref("gone")), call("a", "{}"), call(None, "{")], None),
        (2, 0, "lost", None, "a"),
        (None, 7, "stray", None, "a"),
        (None, None, None, None, None),
    ]
    kind = "conv_id long, turn long, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    schemas = {"add": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}}
    role = F.when(F.col("tool_call_id").isNotNull(), "tool").otherwise("assistant")
    table = spark.createDataFrame(rows, kind).withColumn("role", role)
    written = tool_calls.format_chats(table.repartition(3), schemas).collect()
    got = {(r.conv_id, c.call_id, r.turn): c for r in written for c in r.calls}
    results = {(r.conv_id, r.answers, r.turn): r.status for r in written if r.answers}
    assert {k: (c.status, c.level) for k, c in got.items()} == {
        (1, "a", 0): ("linked", 0), (1, "b", 0): ("linked", 1), (1, "x", 4): ("cyclic", None), (1, "y", 4): ("cyclic", None),
        (1, "z", 4): ("unanswered", 0), (1, "a", 4): ("repeated", 0), (1, None, 4): ("unanswered", 0),
    }
    assert results == {(1, "b", 1): "linked", (1, "a", 2): "linked", (1, "a", 3): "repeated", (2, "a", 0): "orphan", (None, "a", 7): "orphan"}
    text = {(r.conv_id, r.turn): r.json for r in written}
    assert '{"arguments":{"m":"é","n":1},"id":"a","name":"add","result":"one"}' in text[1, 0]
    assert text[1, 3] == '{"content":"again","role":"tool","tool_call_id":"a"}'
    assert got[1, "z", 4].errors == ["no call gone"] and got[1, "a", 4].errors == ["$.n: missing"]
    assert got[1, None, 4].errors == ["arguments are not JSON"]


def test_odd_arguments_and_schemas_are_errors_of_their_call(spark):
    # made-up calls: names and references with half of a surrogate pair, and a tool that takes several types
    calls = [{"id": str(i), "name": "f", "arguments": a} for i, a in enumerate(['{"\\ud800": 1}', '{"n": {"$ref": "\\udfff"}}', '{"n": null}', '{"n": true}'])]
    table = spark.createDataFrame([(1, 0, "assistant", None, calls, None)], f"conv_id long, turn long, role string, text string, tool_calls {tool_calls.CALLS_TYPE}, tool_call_id string")
    schema = {"type": "object", "properties": {"n": {"type": ["integer", "null"]}}, "additionalProperties": False}
    errors = [c.errors for c in tool_calls.format_chats(table, {"f": schema}).first().calls]
    assert errors == [["$.\\ud800: unknown"], ["no call \\udfff"], [], ["$.n: not of type integer or null"]]


def test_every_message_of_a_chat_is_written_in_order(spark):
    # made-up chats without any tool call, one of them longer than what is written at a time
    rows = [(c, t, "user" if t % 2 else "system", f"say {t}") for c, n in ((1, 2500), (2, 3)) for t in range(n)] + [(None, 0, "user", None)] * 2
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    table = table.withColumns({"tool_calls": F.lit(None).cast(tool_calls.CALLS_TYPE), "tool_call_id": F.lit(None).cast("string")})
    written = tool_calls.format_chats(table.repartition(5), {}).collect()
    assert sorted(((r.conv_id, r.turn, r.role, json.loads(r.json)["content"]) for r in written), key=str) == sorted(rows, key=str)
    assert all(r.position == r.turn and r.status is None and r.calls == [] for r in written)
    assert [r.turn for r in written if r.conv_id == 1] == list(range(2500))
