"""Predicate combinators and small expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def _reduce_balanced(
    op: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Reduce as a balanced tree; chaining a few hundred terms overflows the analyzer's stack."""
    mid = len(terms) // 2
    return (
        op(_reduce_balanced(op, terms[:mid]), _reduce_balanced(op, terms[mid:]))
        if mid
        else terms[0]
    )


def verdict(passed: Column) -> Column:
    """Return a ``validation_result`` column containing ``PASS`` or ``FAIL``."""
    return F.when(passed, "PASS").otherwise("FAIL").alias("validation_result")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``/``, this is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only bit ``bit_index & 63`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from the given fields. Non-column values are treated as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, with a column per field, in a ``select``."""
    return F.inline(F.array(*structs))
