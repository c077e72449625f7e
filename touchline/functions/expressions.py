"""General-purpose column expressions with no built-in Spark equivalent."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

RoundFunction = Callable[[Column, int], Column]
MinFunction = Callable[[Column, Column], Column]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*named(fields))


def constant(value: list | dict, sql_type: str) -> Column:
    """Build a nested value from a single JSON literal. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), sql_type)


def map_lookup(
    key: Column | str, mapping: dict[str, object], value_type: str = "STRING"
) -> Column:
    """Look up a string key in ``mapping``, returning null if it is missing."""
    return try_element_at(constant(mapping, f"MAP<STRING, {value_type}>"), key)


def case_when(
    branches: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    expr = None
    for condition, value in branches:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first condition that is true."""
    return case_when(
        ((condition, label) for label, condition in conditions.items()), otherwise
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, from left to right."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column over a group, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudo-random number strictly between 0 and 1 that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def without_nan(number: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(number, lit(None))


def round_half_even(number: Column, decimals: int) -> Column:
    """Scale, round half to even, and scale back: 0.125 becomes 0.12, whereas ``F.round`` returns 0.13."""
    return rint(number * 10.0**decimals) / 10.0**decimals


def at_most(number: Column, limit: Column) -> Column:
    """Cap ``number`` at ``limit``. Nulls are preserved, whereas ``F.least`` would return the limit."""
    return when(number > limit, limit).otherwise(number)
