"""JSON expressions: payload serialisation, typed parsing and document splitting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart import presets


def payload_struct(prefix: str | None = None) -> Column:
    """The raw payload fields of a row gathered into one struct."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}" if prefix else name)

    return F.struct(*[c(name).alias(name) for name in presets.RAW_FIELDS])


def payload_json(payload: Column | None = None) -> Column:
    """Serialise a payload struct to JSON text.

    NULL fields are left out, which parses back as NULL; NaN is written as the
    string ``"NaN"``, which the JSON reader reads back as NaN.
    """
    return F.to_json(payload if payload is not None else payload_struct())


def parse_payload(text: Column | str, schema: T.StructType = presets.RAW_SCHEMA) -> Column:
    """Parse JSON text with a fixed schema, never inferring one.

    A value of the wrong JSON type is NULL while the rest of the document is
    kept; unknown fields are ignored and missing ones are NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(t, schema, {"mode": "PERMISSIVE"})


def text_fields(dtype: T.DataType):
    """Where a schema expects text: ``True`` for a string, a dict per struct, a list per array.

    Only branches that hold text are kept; the splitter uses this to null JSON
    values of another type in those places.
    """
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.StructType):
        spec = {f.name: text_fields(f.dataType) for f in dtype.fields}
        spec = {k: v for k, v in spec.items() if v is not None}
        return spec or None
    if isinstance(dtype, T.ArrayType):
        inner = text_fields(dtype.elementType)
        return None if inner is None else [inner]
    return None


def document_splitter(text_spec=None):
    """A function that gives the documents of a file body, each as its text and whether it is valid JSON.

    It splits as :func:`split_documents` does, but keeps the text of documents
    that do not parse, without the whitespace around it.

    Closures are shipped to executors by value, so Python workers need neither
    this package installed nor anything beyond ``json``. ``text_spec`` (from
    :func:`text_fields`) names where text is expected; a JSON number, boolean,
    object or array found there is replaced by null, so that a value of the
    wrong JSON type is NULL after the typed parse, as it already is for numbers.
    Only documents that change are serialised again.
    """
    import json as _json

    def fix(value, spec) -> bool:
        changed = False
        if isinstance(spec, dict) and isinstance(value, dict):
            for key, sub in spec.items():
                if key not in value or value[key] is None:
                    continue
                if sub is True:
                    if not isinstance(value[key], str):
                        value[key] = None
                        changed = True
                else:
                    changed = fix(value[key], sub) or changed
        elif isinstance(spec, list) and isinstance(value, list):
            for item in value:
                changed = fix(item, spec[0]) or changed
        return changed

    def constant(name: str):  # NaN and Infinity, which Python would accept
        raise ValueError(name)

    def load(text: str):
        try:
            return True, _json.loads(text, parse_constant=constant)
        except (ValueError, RecursionError):
            return False, None

    def document(text: str, value) -> str:
        if text_spec is not None and fix(value, text_spec):
            return _json.dumps(value, ensure_ascii=True)
        return text

    def split(body: str | None) -> list[tuple[str, bool]]:
        try:
            return parts(body)
        except RecursionError:  # nested deeper than any payload
            return [broken(body)]

    def broken(text: str) -> tuple[str, bool]:
        return text.strip(" \t\r\n"), False

    def parts(body: str | None) -> list[tuple[str, bool]]:
        if body is None or body.strip() == "":
            return []
        ok, value = load(body)
        if ok:
            if isinstance(value, list):
                return [(document(_json.dumps(e, ensure_ascii=True), e), True) for e in value]
            return [(document(body, value), True)]
        lines = [line for line in body.split("\n") if line.strip() != ""]
        parsed = [load(line) for line in lines]
        if parsed and parsed[0][0]:
            return [(document(line, v), True) if good else broken(line) for line, (good, v) in zip(lines, parsed)]
        return [broken(body)]

    return split


_split = document_splitter(text_fields(presets.RAW_SCHEMA))


def split_documents(body: str | None) -> list[str | None]:
    """Split one landed file body into JSON document texts.

    A body that parses as one JSON value is one document, or one per element
    when that value is an array. Otherwise, when its first non-blank line
    parses, every non-blank line is a document. Otherwise the body is one
    unparsable document. Unparsable documents are returned as ``None`` so they
    still count, as does one nested too deeply to read; an empty or blank body yields no documents.
    """
    return [text if valid else None for text, valid in _split(body)]


def _make_count():
    split = document_splitter()

    def count(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: len(split(body)))

    return F.pandas_udf(count, T.LongType())


document_count = _make_count()
document_count.__doc__ = """How many documents :func:`split_documents` finds in each file body."""
