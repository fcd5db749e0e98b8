"""Small building blocks for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Iterable[tuple[Column, Column | str | int]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    case_expr = None
    for condition, value in branches:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(None) if case_expr is None else case_expr


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def tally(values: Column) -> Column:
    """Return a (``value``, ``count``) struct per distinct array element, in ascending order."""

    def run_length_encode(sorted_values: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            is_last = index + 1 == F.size(sorted_values)
            return F.when(
                is_last | ~value.eqNullSafe(F.get(sorted_values, index + 1)), index + 1
            )

        def build_counts(run_ends: Column) -> Column:
            def build_entry(end: Column, run_index: Column) -> Column:
                start = F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
                return F.struct(
                    F.get(sorted_values, start).alias("value"),
                    (end - start).alias("count"),
                )

            return F.transform(run_ends, build_entry)

        return bind_once(
            F.array_compact(F.transform(sorted_values, get_run_end)), build_counts
        )

    return bind_once(F.sort_array(values), run_length_encode)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` uses doubles, which lose precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
