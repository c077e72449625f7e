"""Name normalisation and derived keys. The sources share no id, so they are joined on these keys."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    reflect,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    translate,
    upper,
    when,
)

# Letters whose stroke or dot is not a combining mark, and the ASCII equivalents that other sources use.
_SPECIAL_LETTERS = "ıİłŁđĐ"
_ASCII_REPLACEMENTS = "iIlLdD"

# Unicode has combining marks only in its first two planes.
_MAX_MARK_CODE_POINT = 0x1FFFF


@cache
def _build_combining_marks_pattern() -> str:
    """Build a regex for characters with a non-zero combining class, which excludes marks such as vowel signs."""
    marks = {
        code_point
        for code_point in range(_MAX_MARK_CODE_POINT)
        if unicodedata.combining(chr(code_point))
    }
    range_starts = sorted(
        code_point for code_point in marks if code_point - 1 not in marks
    )
    range_ends = sorted(
        code_point for code_point in marks if code_point + 1 not in marks
    )
    ranges = "".join(
        f"{chr(start)}-{chr(end)}"
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    # The lookahead skips the long character class for plain letters. The JVM treats marks newer than it as unassigned.
    return r"(?=[\p{M}\p{Cn}])" + f"[{ranges}]"


def _has_non_ascii(text: Column | str) -> Column:
    return octet_length(text) > length(text)


def _decompose_unicode(text: Column | str, compatibility: bool) -> Column:
    """Normalise to NFKD or NFD. Spark has no built-in for this, so call its bundled ICU library via ``reflect``."""
    return reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(compatibility)
    )


def folded(name: Column | str) -> Column:
    """Build the cross-source join key by stripping accents and lowercasing: ``Łuvo Meïk`` becomes ``luvo meik``."""
    unaccented = regexp_replace(
        _decompose_unicode(name, compatibility=True),
        _build_combining_marks_pattern(),
        "",
    )
    normalised = when(
        _has_non_ascii(name),
        translate(unaccented, _SPECIAL_LETTERS, _ASCII_REPLACEMENTS),
    )
    return lower(coalesce(normalised, name))


def slug(name: Column | str) -> Column:
    """Build the URL slug for a player's showcase page: ``Kavo Meïté`` becomes ``kavo-meite``."""
    lowered = lower(name)
    unaccented = regexp_replace(
        _decompose_unicode(lowered, compatibility=False),
        r"\p{InCombiningDiacriticalMarks}",
        "",
    )
    normalised = when(_has_non_ascii(name), unaccented).otherwise(lowered)
    return array_join(regexp_extract_all(normalised, lit("[a-z0-9]+"), 0), "-")


def initials(name: Column | str) -> Column:
    """Return the uppercase initials of the first two words, shown on cards that have no photo."""
    first_words = F.slice(array_remove(split(name, " "), ""), 1, 2)
    return upper(array_join(transform(first_words, lambda word: word.substr(1, 1)), ""))


def file_key(name: Column | str) -> Column:
    """Format a name for use in file names by replacing spaces with underscores."""
    return replace(name, lit(" "), lit("_"))


def photo_filename(name: Column | str) -> Column:
    """Build the file name of a player's photo."""
    return concat(file_key(name), lit(".png"))


def search_key(name: Column | str) -> Column:
    """Format a name as a search query for the profile site."""
    return replace(name, lit(" "), lit("+"))


def split_on_non_letters(text: Column | str) -> Column:
    """Split a string into alphanumeric tokens, treating punctuation such as hyphens as separators."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def grams(text: Column | str, size: int) -> Column:
    """Return all character n-grams of length ``size``. Each match consumes a character so none starts mid-character."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def sort_words(text: Column | str) -> Column:
    """Sort the words of a string by code point, so that matching ignores the order of given name and surname."""
    return array_join(sort_array(regexp_extract_all(text, lit(r"(?U)\S+"), 0)), " ")
