"""Fetching with a fake transport, landing payloads and the fetch-success gate."""

from __future__ import annotations

import json
import os

import pytest

from obsmart.sources.fetch import NoFetchSucceededError, extract_and_land, keyed_fetch
from obsmart.sources.raw import read_landing_zone


def make_transport(failing: set):
    """A made-up provider: known names answer with a payload, others fail."""

    def transport(row: dict) -> dict:
        name = row["query_name"]
        if name in failing:
            # Made-up error text with a made-up key in the URL.
            return {"status": "server_error", "http_status": 503,
                    "error": f"503 for url: https://provider.invalid/v1?q={name}&appid=FAKEKEY123&units=metric"}
        payload = {"id": len(name), "name": name, "dt": 1755772800, "main": {"temp": 21.5, "humidity": 58}}
        return {"status": "ok", "http_status": 200, "payload": json.dumps(payload)}

    return transport


def _keys(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "key_id bigint, query_name string")


def test_one_failing_key_leaves_one_payload(spark, scratch):
    results = extract_and_land(_keys(spark, ["New York", "Atlantis"]), make_transport({"Atlantis"}), scratch)
    rows = {r.key: r for r in results.collect()}
    assert rows["New York"].status == "ok" and rows["Atlantis"].status == "server_error"
    assert "FAKEKEY123" not in rows["Atlantis"].error and "appid=***" in rows["Atlantis"].error
    docs = read_landing_zone(spark, f"{scratch}/raw").collect()
    assert [d.name for d in docs] == ["New York"]
    year_dirs = os.listdir(f"{scratch}/raw")
    assert any(d.startswith("year=") for d in year_dirs)


def test_all_failing_keys_raise(spark, scratch):
    with pytest.raises(NoFetchSucceededError):
        extract_and_land(_keys(spark, ["A", "B"]), make_transport({"A", "B"}), scratch)
    assert not os.path.exists(f"{scratch}/raw")


def test_transport_exceptions_are_recorded(spark):
    def broken(row):
        raise TimeoutError("read timed out")

    rows = keyed_fetch(_keys(spark, ["X"]), broken).collect()
    assert rows[0].status == "connection_error" and "TimeoutError" in rows[0].error


def test_each_run_counts_and_lands_only_its_own_fetches(spark, scratch):
    def indented(row):
        return {"status": "ok", "http_status": 200, "payload": json.dumps({"name": row["query_name"]}, indent=2)}

    extract_and_land(_keys(spark, ["A", "B"]), indented, scratch)
    with pytest.raises(NoFetchSucceededError):
        extract_and_land(_keys(spark, ["A", "B"]), make_transport({"A", "B"}), scratch)
    assert extract_and_land(_keys(spark, ["C"]), indented, scratch).count() == 1
    assert sorted(d.name for d in read_landing_zone(spark, f"{scratch}/raw").collect()) == ["A", "B", "C"]
