"""String expressions: landing paths, search keys, masking and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmart import presets
from obsmart.functions.time import format_utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_slug(name: Column | str) -> Column:
    """City name in lower case with every space as ``_``; nothing trimmed."""
    return F.replace(F.lower(_col(name)), F.lit(" "), F.lit("_"))


def landing_path(name: Column | str, fetched_at: Column | str) -> Column:
    """``YYYY/MM/DD/<slug>_<YYYYMMDD_HHMMSS>.json`` from the UTC fetch time.

    The fetch time is truncated to the second. A NULL name gives NULL.
    """
    ts = _col(fetched_at)
    return F.concat(
        format_utc(ts, "yyyy/MM/dd/"),
        city_slug(name),
        F.lit("_"),
        format_utc(ts, "yyyyMMdd_HHmmss"),
        F.lit(".json"),
    )


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_file(path: Column | str) -> Column:
    """True when the file name starts with ``_`` or ``.``, as file readers skip them."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def trim_search_text(text: Column | str) -> Column:
    """Remove leading and trailing whitespace (space, tab, CR, LF, FF, VT)."""
    return F.btrim(_col(text), F.lit(presets.SEARCH_TRIM_CHARS))


def search_text_length(text: Column | str) -> Column:
    """Length in Unicode code points of the text as typed."""
    return F.length(_col(text))


def search_key_accepted(text: Column | str, max_length: int = presets.SEARCH_MAX_LENGTH) -> Column:
    """True when the text has 1 to ``max_length`` code points and is not blank."""
    n = search_text_length(text)
    return n.between(1, max_length) & (F.length(trim_search_text(text)) > 0)


def search_key(text: Column | str, max_length: int = presets.SEARCH_MAX_LENGTH) -> Column:
    """The trimmed search text when accepted, else NULL."""
    return F.when(search_key_accepted(text, max_length), trim_search_text(text))


def search_rejection_reason(text: Column | str, max_length: int = presets.SEARCH_MAX_LENGTH) -> Column:
    """NULL when accepted, else ``too_long``, ``empty`` or ``blank``."""
    n = search_text_length(text)
    return (
        F.when(search_key_accepted(text, max_length), F.lit(None).cast("string"))
        .when(n > max_length, F.lit("too_long"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("blank"))
    )


def mask_query_parameter(text: Column | str, parameter: str = "appid", mask: str = "***") -> Column:
    """Replace the value of every ``parameter=`` in the text by ``mask``.

    A value runs up to the next ``&``, whitespace, quote, ``)`` or the end.
    """
    pattern = "(" + parameter + "=)[^&\\s\"')]*"
    return F.regexp_replace(_col(text), pattern, "$1" + mask.replace("$", "\\$"))


def fixed_decimal(value: Column | str, digits: int, missing: str = "-") -> Column:
    """Fixed-decimal text: half away from zero on the shortest decimal form.

    No thousands separators; ``missing`` stands for NULL or NaN, and a negative
    zero is written without its sign.
    """
    v = _col(value)
    rounded = v.try_cast(f"decimal(38,{digits})")
    return F.coalesce(rounded.cast("string"), F.lit(missing))


def plain_decimal(value: Column | str, missing: str = "-") -> Column:
    """A number in its shortest decimal form, unrounded and without an exponent: 12.0 is ``12``.

    Digits beyond the 18th decimal are cut; NULL, NaN and numbers of over 38 digits give ``missing``.
    """
    v = _col(value)
    exact = F.regexp_replace(v.try_cast("decimal(38,18)").cast("string"), "\\.?0+$", "")
    return F.coalesce(exact, v.try_cast("decimal(38,0)").cast("string"), F.lit(missing))


def dash_if_null(value: Column | str, missing: str = "-") -> Column:
    """The value as text, or ``missing`` when it is NULL."""
    return F.coalesce(_col(value).cast("string"), F.lit(missing))


def city_label(name: Column | str, country: Column | str, missing: str = "-") -> Column:
    """``name (country)`` with ``missing`` for a NULL part."""
    return F.concat(dash_if_null(name, missing), F.lit(" ("), dash_if_null(country, missing), F.lit(")"))
