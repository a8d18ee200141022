"""The raw landing layer: document splitting, typed parsing and JSON round trips."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsmart.functions import parse_payload, split_documents
from obsmart.plans import landing_jobs, payload_jobs
from obsmart.presets import RAW_SCHEMA
from obsmart.sources.raw import PIECE_CHARACTERS, _split_files, documents, inventory_landing_zone, read_raw_files, unparsable_documents
from tests.conftest import data_dir


def test_split_documents_forms():
    one = json.dumps({"id": 1}, indent=2)
    assert split_documents(one) == [one]
    assert split_documents('[{"id": 1}, {"id": 2}]') == ['{"id": 1}', '{"id": 2}']
    assert split_documents('{"id": 1}\n\n{"id": 2}\n{"id":') == ['{"id": 1}', '{"id": 2}', None]
    assert split_documents('{\n  "id": 1,\n  "name": "trunc') == [None]
    assert split_documents("") == [] and split_documents("  \n") == []
    assert split_documents('{"id": 1} trailing') == [None]


def test_wrong_types_are_null_and_the_rest_is_kept(spark):
    # Made-up bodies with mistyped fields.
    bodies = [
        (1, '{"id": "12", "name": "A", "main": {"temp": "n/a", "humidity": 50}}'),
        (2, '{"id": 5, "dt": 17.5, "name": "B\\u00e9", "weather": []}'),
        (3, '{"id": 6, "name": 42, "sys": {"country": 7}, "weather": [{"main": "Rain", "description": 1}]}'),
    ]
    rows = {r.file_id: r for r in documents(spark.createDataFrame(bodies, "file_id bigint, body string")).collect()}
    assert rows[1].id is None and rows[1].name == "A" and rows[1].main.temp is None and rows[1].main.humidity == 50
    assert rows[2].id == 5 and rows[2].dt is None and rows[2].name == "Bé" and rows[2].weather == []
    assert rows[3].id == 6 and rows[3].name is None and rows[3].sys.country is None
    assert [(w.main, w.description) for w in rows[3].weather] == [("Rain", None)]


def _typed(value, kind):
    """A JSON value as the fixed schema reads it: NULL unless its JSON type fits."""
    if kind == "int":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None
    if kind == "float":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def _python_reading(doc):
    value = json.loads(doc) if doc is not None else None
    if not isinstance(value, dict):
        return (None,) * 8

    def part(name):
        v = value.get(name)
        return v if isinstance(v, dict) else {}

    weather = value.get("weather")
    first = weather[0] if isinstance(weather, list) and weather and isinstance(weather[0], dict) else {}
    return (
        _typed(value.get("id"), "int"),
        _typed(value.get("name"), "str"),
        _typed(value.get("dt"), "int"),
        _typed(part("coord").get("lat"), "float"),
        _typed(part("sys").get("country"), "str"),
        _typed(part("main").get("temp"), "float"),
        _typed(part("main").get("humidity"), "int"),
        _typed(first.get("main"), "str"),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_raw_files_matches_a_python_reading(spark, scale):
    folder = data_dir(scale)
    table = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    expected = {}
    for f in table:
        name = f["landing_path"].rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        for i, doc in enumerate(split_documents(f["body"])):
            expected[(f["file_id"], i)] = _python_reading(doc)
    got = {}
    for r in landing_jobs.read_raw_files(spark, folder).collect():
        first = r.weather[0] if r.weather else None
        got[(r.file_id, r.doc_index)] = (
            r.id, r.name, r.dt, r.coord.lat if r.coord else None, r.sys.country if r.sys else None,
            r.main.temp if r.main else None, r.main.humidity if r.main else None, first.main if first else None,
        )
    assert got.keys() == expected.keys()
    bad = [k for k in expected if got[k] != expected[k]]
    assert not bad, (len(bad), bad[:2], [got[k] for k in bad[:2]], [expected[k] for k in bad[:2]])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_inventory_counts(spark, scale):
    folder = data_dir(scale)
    table = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    expected = {f["file_id"]: len(split_documents(f["body"])) for f in table}
    got = {r.file_id: r.document_count for r in landing_jobs.file_inventory(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_files_match_a_python_grouping(spark, scale):
    folder = data_dir(scale)
    first = {}
    expected = set()
    for f in sorted(pq.read_table(f"{folder}/landing_files.parquet").to_pylist(), key=lambda f: f["file_id"]):
        if not f["body"]:
            continue
        h = hashlib.sha256(f["body"].encode()).hexdigest()
        if h in first:
            expected.add((f["file_id"], first[h]))
        else:
            first[h] = f["file_id"]
    got = {(r.file_id, r.original_file_id) for r in landing_jobs.replayed_files(spark, folder).collect()}
    assert got == expected


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_json_round_trips(spark, scale):
    folder = data_dir(scale)
    original = spark.read.parquet(f"{folder}/weather_payloads.parquet")
    text = payload_jobs.payload_json(spark, folder)
    back = text.select("ingest_seq", parse_payload("payload").alias("p")).select("ingest_seq", "p.*")
    cols = [f.name for f in RAW_SCHEMA.fields]
    a = {r.ingest_seq: r.asDict(recursive=True) for r in original.select("ingest_seq", *cols).collect()}
    b = {r.ingest_seq: r.asDict(recursive=True) for r in back.collect()}
    assert a.keys() == b.keys()
    bad = [k for k in a if not _same(a[k], b[k])]
    assert not bad, (bad[:3], a[bad[0]], b[bad[0]])


def test_landing_path_example(spark):
    import datetime as dt

    from obsmart.functions import landing_path

    df = spark.createDataFrame(
        [("New York", dt.datetime(2026, 3, 2, 4, 5, 6, 700000, tzinfo=dt.timezone.utc)), ("Oslo ", dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)), (None, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc))],
        "name string, fetched_at timestamp",
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(landing_path("name", "fetched_at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2026/03/02/new_york_20260302_040506.json", "2026/03/02/oslo__20260302_000000.json", None]


def test_inventory_of_a_landing_folder(spark, scratch):
    os.makedirs(f"{scratch}/2026/03/01")
    # Made-up landed files: one document, JSON Lines, an empty file and a truncated one.
    bodies = {
        "a.json": json.dumps({"id": 1, "name": "A"}, indent=2),
        "b.json": '{"id": 2}\n{"id": 3}\n',
        "c.json": "",
        "d.json": '{"id": 4, "na',
    }
    for name, body in bodies.items():
        with open(f"{scratch}/2026/03/01/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = {r.path.rsplit("/", 1)[-1]: r.document_count for r in inventory_landing_zone(spark, scratch).collect()}
    assert rows == {"a.json": 1, "b.json": 2, "c.json": 0, "d.json": 1}


@settings(max_examples=60, deadline=None)
@given(
    docs=st.lists(
        st.dictionaries(st.sampled_from(["id", "name", "dt"]), st.one_of(st.integers(), st.text(max_size=8), st.none())),
        min_size=1,
        max_size=5,
    ),
    form=st.sampled_from(["lines", "array", "indented"]),
)
def test_split_documents_counts_every_document(docs, form):
    if form == "lines":
        body = "\n".join(json.dumps(d) for d in docs) + "\n"
        expected = len(docs)
    elif form == "array":
        body = json.dumps(docs, indent=2)
        expected = len(docs)
    else:
        body = json.dumps(docs[0], indent=2)
        expected = 1
    parts = split_documents(body)
    assert len(parts) == expected
    # Text fields holding another JSON type are nulled; other fields are left to the typed parse.
    want = [{k: (None if k == "name" and not isinstance(v, str) else v) for k, v in d.items()} for d in docs]
    assert [json.loads(p) for p in parts] == (want if form != "indented" else want[:1])


def test_a_body_nested_too_deeply_is_one_unparsable_document(spark):
    # Made-up bodies: one of nothing but brackets between two good ones.
    bodies = [(1, '{"id": 1}'), (2, "[" * 100_000), (3, '{"id": 3}')]
    rows = documents(spark.createDataFrame(bodies, "file_id bigint, body string")).collect()
    assert sorted((r.file_id, r.id) for r in rows if r.file_id != 2) == [(1, 1), (3, 3)]
    assert [r.id for r in rows if r.file_id == 2] == [None]


def test_each_body_is_split_once(spark, scratch):
    # Made-up landed files, one of them broken.
    files = [(1, "a/one.json", '{"id": 1}\n{"id": 2}'), (2, "a/cut.json", '{"id": ')]
    spark.createDataFrame(files, "file_id long, landing_path string, body string").write.parquet(f"{scratch}/files")
    landing = spark.read.parquet(f"{scratch}/files")
    for docs in (read_raw_files(landing), unparsable_documents(landing)):
        plan = docs._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("EvalPython|MapInArrow", plan)) == 1, plan


def test_documents_leave_a_task_in_small_pieces():
    # Made-up bodies: large single documents, an empty file and many small lines.
    large = [json.dumps({"id": i, "name": "x" * 300_000}) for i in range(20)]
    lines = [json.dumps({"id": i}) for i in range(5_000)]
    batch = pa.RecordBatch.from_pydict({"file_id": [*range(22)], "body": [*large, "", "\n".join(lines)]})
    pieces = list(_split_files(typed=True, first=None, outer=False)([batch]))
    assert max(piece.nbytes for piece in pieces) < 2 * PIECE_CHARACTERS
    rows = [tuple(row.values()) for piece in pieces for row in piece.to_pylist()]
    assert rows == [(i, 0, text, True) for i, text in enumerate(large)] + [(21, i, text, True) for i, text in enumerate(lines)]
