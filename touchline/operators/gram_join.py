"""Generate candidate pairs for an exact similarity join on long names, using q-gram prefix filtering.

A deletion changes at most q of a name's q-grams and an insertion at most q - 1, so similar names have a known minimum
overlap (Gravano et al., VLDB 2001). When grams are sorted by ascending corpus frequency, the first few shared grams
fall within a prefix of both names' gram lists (Chaudhuri et al., ICDE 2006; Wang et al., SIGMOD 2012). Only prefix
grams are used as join keys, which reduces the keys per name and excludes its most frequent grams.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    unhex,
)

from touchline.functions.names import grams
from touchline.operators.frames import materialize
from touchline.operators.joins import lookup_join, salted_join

# Fraction of the shared grams that must appear in the prefixes. Higher values give more keys and fewer candidates.
_MATCHED_GRAM_FRACTION = 0.25
# Below this similarity threshold, matching names are not guaranteed to share a bigram.
_MIN_BIGRAM_THRESHOLD = 70


def min_lcs_length(length: Column, other_length: Column, threshold: int) -> Column:
    """Return the minimum longest common subsequence (LCS) length for strings of these lengths to meet ``threshold``."""
    return ceil((length + other_length) * threshold / 200)


def min_match_length(length: Column, threshold: int) -> Column:
    """Return the minimum length a string needs to meet ``threshold`` against a string of the given length."""
    return ceil(length * threshold / (200 - threshold))


def _gram_size(threshold: int) -> int:
    return 2 if threshold >= _MIN_BIGRAM_THRESHOLD else 1


def _min_shared_grams(length: Column, other_length: Column, threshold: int) -> Column:
    padding = _gram_size(threshold) - 1
    return (
        ceil(
            (length + other_length)
            * ((2 * padding + 1) * threshold - 200 * padding)
            / 200
        )
        + padding
    )


def _prefix_length(length: Column, other_length: Column, threshold: int) -> Column:
    """Return the number of prefix grams needed to match a string of ``other_length``. It also covers longer strings."""
    min_overlap = _min_shared_grams(length, other_length, threshold)
    return (
        length
        + _gram_size(threshold)
        - 1
        - min_overlap
        + ceil(min_overlap * _MATCHED_GRAM_FRACTION)
    )


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))


def prefix_keys(names: DataFrame, candidates: DataFrame, threshold: int) -> DataFrame:
    """Return each distinct string's prefix keys: a ``token`` (gram and occurrence number) and its frequency ``rank``.

    Strings are identified by ``digest`` to avoid repeating the full text with every key.
    """
    texts = names.selectExpr("name AS text", "TRUE AS is_name").union(
        candidates.selectExpr("match", "FALSE")
    )
    id_cols = ("digest", "length", "is_name")
    q = _gram_size(threshold)
    padded = concat(lit(" " * (q - 1)), "text", lit(" " * (q - 1)))
    texts = texts.distinct().withColumns(
        {"digest": _digest("text"), "length": F.length("text").cast("BIGINT")}
    )
    gram_counts = (
        texts.select(*id_cols, explode(grams(padded, q)).alias("gram"))
        .groupBy(*id_cols, "gram")
        .count()
    )
    tokens = gram_counts.withColumn("occurrence", explode(sequence(lit(1), "count")))
    tokens = materialize(
        tokens.select(*id_cols, concat("gram", "occurrence").alias("token"))
    )
    rank_window = Window.partitionBy(*id_cols).orderBy("count", "token")
    ranked = lookup_join(
        tokens, tokens.groupBy("token").count(), "token", spread_by="digest"
    )
    ranked = ranked.select(
        *id_cols, "token", row_number().over(rank_window).alias("rank")
    )
    length = col("length")
    return ranked.filter(
        col("rank")
        <= _prefix_length(length, min_match_length(length, threshold), threshold)
    )


def prefix_filter_join(
    names: DataFrame, candidates: DataFrame, threshold: int
) -> DataFrame:
    """Return a superset of the pairs whose ``name`` and ``match`` meet ``threshold``. Neither string may be empty."""
    keys = materialize(prefix_keys(names, candidates, threshold))
    probe_keys = keys.filter("is_name").drop("is_name")
    index_keys = (
        keys.filter("NOT is_name")
        .drop("is_name")
        .toDF("other_digest", "other_length", "token", "other_rank")
    )
    length = col("length")
    other_length = col("other_length")
    token_matches = salted_join(probe_keys, index_keys, "token", "digest").filter(
        (min_lcs_length(length, other_length, threshold) <= least(length, other_length))
        & (col("rank") <= _prefix_length(length, other_length, threshold))
        & (col("other_rank") <= _prefix_length(other_length, length, threshold))
    )
    pairs = token_matches.groupBy(
        "digest", "other_digest", length, other_length
    ).count()
    pairs = pairs.filter(
        col("count")
        >= _min_shared_grams(length, other_length, threshold) * _MATCHED_GRAM_FRACTION
    )
    with_names = pairs.select("digest", "other_digest").join(
        names.withColumn("digest", _digest("name")), "digest"
    )
    joined = with_names.join(
        candidates.withColumn("other_digest", _digest("match")), "other_digest"
    )
    return joined.select(*names.columns, *candidates.columns)
