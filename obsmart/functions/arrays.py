"""Array expressions: first-element fields and rule failure lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element_field(array: Column | str, field: str) -> Column:
    """A field of the array's first element; NULL when the array is NULL or empty."""
    arr = F.col(array) if isinstance(array, str) else array
    return F.get(arr, 0).getField(field)


def failed_codes(checks: Sequence[tuple[str, Column]]) -> Column:
    """The codes whose failure condition is true, in the given order.

    A condition that is NULL (a NULL measure) does not fail. The result is an
    empty array, never NULL, when nothing fails.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def join_codes(codes: Column | str, separator: str = ", ") -> Column:
    """Failure codes as one text, joined by ``separator``."""
    arr = F.col(codes) if isinstance(codes, str) else codes
    return F.array_join(arr, separator)
