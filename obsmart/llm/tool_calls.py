"""Chats written as canonical JSON, their tool calls linked to results and checked.

A call and its result find each other by their identifier within a conversation. A call may
use the result of another one: an argument ``{"$ref": "<id>"}`` stands for it. Each call has
a level, so that calls sorted by it come after all that they use.

A conversation is written in order and as a whole, by one task that holds its messages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
REFERENCE = "$ref"
#: Messages turned into Python objects, and written, at a time.
ROWS = 1000

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def canonical_json(value: Any) -> str:
    """JSON with sorted keys and no spaces; characters stay as they are where UTF-8 has them."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    try:
        text.encode()
    except UnicodeEncodeError:  # half of a surrogate pair can only be written escaped
        text = json.dumps(value, sort_keys=True, separators=(",", ":"), allow_nan=False)
    return text


def schema_errors(value: Any, schema: Mapping[str, Any], at: str = "$") -> list[str]:
    """Where ``value`` breaks a JSON schema.

    Knows ``type`` (one or a list), ``enum``, ``required``, ``properties``, ``additionalProperties: false``,
    ``items``, ``minimum``, ``maximum`` and ``maxLength``. A reference to another call's
    result fits everywhere, as its value isn't known.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = (isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("number", "integer")) for kind in kinds)
    if kinds and not any(fits):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    errors = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", ()) if name not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{at}.{name}: unknown" for name in sorted(value.keys() - known.keys())]
        for name in sorted(value.keys() & known.keys()):
            errors += schema_errors(value[name], known[name], f"{at}.{name}")
    elif isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    elif isinstance(value, str) and len(value) > schema.get("maxLength", len(value)):
        errors.append(f"{at}: too long")
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            errors.append(f"{at}: out of range")
    return errors


def _references(value: Any) -> set[str]:
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return {str(value[REFERENCE])}
        value = list(value.values())
    return set().union(*map(_references, value)) if isinstance(value, list) and value else set()


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _examine(name: str | None, arguments: str | None, schemas: Mapping[str, Mapping[str, Any]]) -> tuple[str | None, list[str], list[str]]:
    """Canonical arguments (null if unreadable), errors, and ids of the calls they use."""
    try:
        value = json.loads(arguments or "{}", parse_constant=_no_constant)
        text = canonical_json(value)
        errors = schema_errors(value, schemas[name]) if name in schemas else ["unknown tool"]
        return text, errors, sorted(_references(value))
    except (ValueError, RecursionError):
        return None, ["arguments are not JSON"], []


def _levels(uses: list[list[int]]) -> list[int | None]:
    """For each call one above the highest level of those it uses, from 0; none on a cycle or behind one."""
    users: list[list[int]] = [[] for _ in uses]
    for call, used in enumerate(uses):
        for other in used:
            users[other].append(call)
    waits, levels = [len(used) for used in uses], [None] * len(uses)
    ready = [call for call, n in enumerate(waits) if n == 0]
    for call in ready:
        levels[call] = max((levels[other] + 1 for other in uses[call]), default=0)
        for user in users[call]:
            waits[user] -= 1
            if waits[user] == 0:
                ready.append(user)
    return levels


def _object(**members: str) -> str:
    """Canonical JSON of an object whose members are canonical JSON already."""
    return "{" + ",".join(f'"{name}":{members[name]}' for name in sorted(members)) + "}"


def _format(messages: list[dict[str, Any]], schemas: Mapping[str, Mapping[str, Any]]) -> Iterator[dict[str, Any]]:
    """The rows of one conversation, whose messages come in order."""
    calls = [(at, call or {}) for at, message in enumerate(messages) for call in message["tool_calls"] or ()]
    owners: dict[str, int] = {}
    for number, (_, call) in enumerate(calls):
        if call.get("id") is not None:
            owners.setdefault(call["id"], number)
    results: dict[str, int] = {}
    for at, message in enumerate(messages):
        if message["tool_call_id"] is not None:
            results.setdefault(message["tool_call_id"], at)
    examined = [_examine(call.get("name"), call.get("arguments"), schemas) for _, call in calls]
    levels = _levels([[owners[i] for i in uses if i in owners] for _, _, uses in examined])

    facts: list[list[dict[str, Any]]] = [[] for _ in messages]
    texts: list[list[str]] = [[] for _ in messages]
    for number, ((at, call), (arguments, errors, uses), level) in enumerate(zip(calls, examined, levels)):
        call_id, name = call.get("id"), call.get("name")
        first = call_id is None or owners[call_id] == number
        answer = results.get(call_id) if first and call_id is not None else None
        status = "repeated" if not first else "cyclic" if level is None else "unanswered" if answer is None else "linked"
        # half of a surrogate pair, which JSON may hold, has no place in a text column
        errors = [e.encode("utf-8", "backslashreplace").decode() for e in errors + [f"no call {i}" for i in uses if i not in owners]]
        facts[at].append({"call_id": call_id, "name": name, "level": level, "status": status, "errors": errors})
        result = None if answer is None else messages[answer]["text"]
        texts[at].append(
            _object(arguments=arguments or "null", id=canonical_json(call_id), name=canonical_json(name), result=canonical_json(result))
        )
    for at, message in enumerate(messages):
        answers, status = message["tool_call_id"], None
        members = {"content": canonical_json(message["text"]), "role": canonical_json(message["role"])}
        if message["tool_calls"]:
            members["tool_calls"] = f"[{','.join(texts[at])}]"
        if answers is not None:
            members["tool_call_id"] = canonical_json(answers)
            status = "orphan" if answers not in owners else "linked" if results[answers] == at else "repeated"
        yield {
            "conv_id": message["conv_id"], "position": at, "turn": message["turn"], "role": message["role"], "calls": facts[at],
            "answers": answers, "status": status, "json": _object(**members),
        }


def format_chats(messages: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    """One row of canonical JSON per message, with its tool calls and their results.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (``id``, ``name``
    and ``arguments`` of each) and, for results, ``tool_call_id``; further columns are ignored.
    ``schemas`` has the JSON schema of each tool's arguments. A message without ``conv_id`` is
    a conversation of its own.

    Returns ``conv_id``, ``position`` in the conversation from 0, ``turn``, ``role``, ``calls``,
    ``answers`` (the id of the call whose result the message is), ``status`` and ``json``.
    ``calls`` has ``call_id``, ``name``, ``level``, ``status`` and ``errors`` of each call;
    references to ids that no call has are errors. A call is ``linked``, ``unanswered``,
    ``repeated`` (an earlier call has the same id, and the result) or ``cyclic`` (it waits for
    itself; no level). A result is ``linked``, ``repeated`` (an earlier one answers the same
    call) or ``orphan`` (there is no such call); other messages have no status. Arguments that
    are no JSON are null in ``json``.
    """
    columns = ["conv_id", "turn", "tool_call_id", "role", "text", "tool_calls"]
    messages = messages.select(
        "conv_id", F.col("turn").cast("long"), F.col("tool_call_id").cast("string"), F.col("role").cast("string"),
        F.col("text").cast("string"), F.col("tool_calls").cast(CALLS_TYPE),
    )
    # messages without conversation needn't meet, so they are spread by what they say
    place = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "text")).otherwise(F.xxhash64("conv_id"))
    together = messages.repartition(place).sortWithinPartitions(*columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fact = {"call_id": pa.string(), "name": pa.string(), "level": pa.int32(), "status": pa.string(), "errors": pa.list_(pa.string())}
        schema, alone = None, 0

        def rows() -> Iterator[tuple[Any, dict[str, Any]]]:
            nonlocal schema, alone
            for batch in batches:
                schema = schema or pa.schema({
                    "conv_id": batch.schema.field("conv_id").type, "position": pa.int64(), "turn": pa.int64(), "role": pa.string(),
                    "calls": pa.list_(pa.struct(list(fact.items()))), "answers": pa.string(), "status": pa.string(), "json": pa.string(),
                })
                for start in range(0, batch.num_rows, ROWS):
                    for row in batch.slice(start, ROWS).to_pylist():
                        alone += row["conv_id"] is None
                        yield (row["conv_id"], alone if row["conv_id"] is None else 0), row

        ready: list[dict[str, Any]] = []
        for _, group in groupby(rows(), key=lambda x: x[0]):
            for row in _format([message for _, message in group], schemas):
                ready.append(row)
                if len(ready) == ROWS:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    kind = dict(messages.dtypes)["conv_id"]
    calls = "array<struct<call_id:string,name:string,level:int,status:string,errors:array<string>>>"
    return together.mapInArrow(
        write, f"conv_id {kind}, position long, turn long, role string, calls {calls}, answers string, status string, json string"
    )
