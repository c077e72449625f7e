"""Parsers for loosely formatted fields in the statistics sources."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    endswith,
    lit,
    ltrim,
    regexp_substr,
    substring_index,
    trim,
    upper,
    when,
)

from touchline.domain import DEFAULT_MATCHDAYS, LEAGUE_BY_CODE, POSITIONS
from touchline.functions.expressions import map_lookup

# Spark's cast also accepts 'NaN', '1d' and hexadecimal, none of which is a valid statistic.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,3})? *\z"


def age_in_years(text: Column | str) -> Column:
    """Parse the years from an age such as ``19`` or ``19-290`` (years-days); null if there are no leading digits."""
    return regexp_substr(ltrim(text), lit("^[0-9]+")).try_cast("INT")


def number(text: Column, sql_type: str) -> Column:
    """Parse a finite decimal string as ``sql_type``, truncating for integer types; null if invalid or out of range."""
    decimal_text = when(text.rlike(_DECIMAL_PATTERN), text)
    if sql_type != "DOUBLE":
        return decimal_text.try_cast("DECIMAL(38, 18)").try_cast(sql_type)
    parsed = decimal_text.try_cast("DOUBLE")
    return when(F.abs(parsed) < math.inf, parsed)


def millions(amount: Column | str) -> Column:
    """Parse an amount such as ``€8.00m`` or ``€800k`` into millions; null otherwise, e.g. for the site's ``-``."""
    value = regexp_substr(amount, lit(r"(?<=^€)[0-9]{1,9}([.][0-9]+)?(?=[km]\z)")).cast(
        "DOUBLE"
    )
    return value / when(endswith(amount, lit("k")), 1000.0).otherwise(1.0)


def nation_code(text: Column | str) -> Column:
    """Extract the last word and uppercase it: ``fr FRA`` becomes ``FRA``."""
    return upper(regexp_substr(text, lit(r"(?U)\S++(?=\s*\z)")))


def primary_position(text: Column | str) -> Column:
    """Extract the first position from a list such as ``MF,FW``. Unrecognised values default to midfield."""
    first = trim(substring_index(text, ",", 1))
    return when(first.isin(*POSITIONS), first).otherwise("MF")


def league_label(code: Column | str) -> Column:
    """Map either source's league code to its display name; unknown values pass through unchanged."""
    return coalesce(
        map_lookup(code, {key: league.label for key, league in LEAGUE_BY_CODE.items()}),
        code,
    )


def league_matchdays(code: Column | str) -> Column:
    """Return the number of matches each club in the league plays per season."""
    matchdays = {key: league.matchdays for key, league in LEAGUE_BY_CODE.items()}
    return coalesce(map_lookup(code, matchdays, "INT"), lit(DEFAULT_MATCHDAYS))
