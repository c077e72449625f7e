"""An exact similarity join on names, implemented as an equi-join on name segments.

A ratio of at least t between names of known lengths allows at most d insertions and deletions. If one name is split
into d + 1 segments, one of them appears unchanged in the other; more precisely, some segment i does after exactly i
edits (Li et al., "Pass-Join", VLDB 2012). Candidates are therefore indexed by segment, and each name probes the few
positions where such a segment could occur. No pair that meets the threshold is missed.

The number of positions grows quadratically with length, so this is used only for short names. Long names are indexed by
their rarest q-grams (``gram_join``), which need few keys for their length but are not selective enough for short names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    col,
    explode,
    floor,
    inline,
    lit,
    sequence,
    split,
    substring,
    transform,
    xxhash64,
)

from touchline.functions.expressions import record
from touchline.functions.similarity import TextComparator, similarity
from touchline.operators.frames import (
    prevent_filter_pushdown,
    repartition_across_cores,
    union_all,
)
from touchline.operators.gram_join import (
    min_lcs_length,
    prefix_filter_join,
    min_match_length,
)
from touchline.operators.joins import salted_join
from touchline.session import run_concurrently

# The maximum name length for segment-based lookup.
MAX_SHORT_NAME_LENGTH = 48

# Each edit changes at most one bit of a letter bitmap, so this filter prunes nearly all false positives in the join.
_LETTER_BITMAP_FILTER = """
    bit_count(name_odd ^ match_odd) <= name_spare + match_spare
    AND bit_count(name_any & ~match_any) <= name_spare
    AND bit_count(match_any & ~name_any) <= match_spare"""


def _segment_key(text_col: str, segment_index: Column, shift: Column | int) -> Column:
    """Build the join key for the substring of ``text_col`` at a candidate segment's position, offset by ``shift``."""
    length = col("cut_length")
    num_segments = col("edits") + 1
    start = floor(segment_index * length / num_segments)
    end = floor((segment_index + 1) * length / num_segments)
    segment = substring(
        text_col, (start + shift + 1).cast("INT"), (end - start).cast("INT")
    )
    return xxhash64(length, num_segments, segment_index, segment).alias("piece_key")


def _explode_range(end_col: str) -> Column:
    return explode(sequence(lit(0), end_col))


def _candidate_lengths(length: Column, threshold: int) -> Column:
    return sequence(
        min_match_length(length, threshold),
        floor(length * (200 - threshold) / threshold),
    )


def _with_letter_bitmaps(df: DataFrame, text_col: str) -> DataFrame:
    """Add the text length, a bitmap of the letters present, and a bitmap of the letters with an odd count."""
    zero = lit(0).cast("BIGINT")
    one = lit(1).cast("BIGINT")
    bits = transform(
        split(text_col, ""),
        lambda letter: call_function("shiftleft", one, F.ascii(letter)),
    )
    signature_cols = {
        f"{text_col}_length": F.length(text_col).cast("BIGINT"),
        f"{text_col}_any": aggregate(
            "_bits", zero, lambda bitmap, bit: bitmap.bitwiseOR(bit)
        ),
        f"{text_col}_odd": aggregate(
            "_bits", zero, lambda bitmap, bit: bitmap.bitwiseXOR(bit)
        ),
    }
    return (
        repartition_across_cores(df, text_col)
        .withColumn("_bits", bits)
        .withColumns(signature_cols)
    )


def _segmentation(name_length: Column, match_length: Column, threshold: int) -> Column:
    """Return the segmentation parameters for a pair of lengths, and the maximum unmatched letters on each side."""
    lcs_length = min_lcs_length(name_length, match_length, threshold)
    max_unmatched = {
        "name_spare": name_length - lcs_length,
        "match_spare": match_length - lcs_length,
    }
    return record(
        cut_length=match_length,
        edits=name_length + match_length - 2 * lcs_length,
        **max_unmatched,
    )


def _pieces(candidates_df: DataFrame, threshold: int) -> DataFrame:
    """Segment each candidate once per distinct edit distance limit across the name lengths it could match."""
    length = col("match_length")
    segmentations = transform(
        _candidate_lengths(length, threshold),
        lambda name_length: _segmentation(name_length, length, threshold).dropFields(
            "name_spare", "match_spare"
        ),
    )
    return (
        _with_letter_bitmaps(candidates_df, "match")
        .select("*", inline(array_distinct(segmentations)))
        .withColumn("piece", _explode_range("edits"))
        .select(
            *candidates_df.columns,
            "match_any",
            "match_odd",
            _segment_key("match", col("piece"), shift=0),
        )
    )


def segment_lookup_keys(names_df: DataFrame, threshold: int) -> DataFrame:
    """Generate one join key per segmentation and possible number of insertions and deletions before a segment."""
    length = col("name_length")
    inserted = col("inserted")
    deleted = col("deleted")
    segmentations = transform(
        _candidate_lengths(length, threshold),
        lambda match_length: _segmentation(length, match_length, threshold),
    )
    join_key = _segment_key("name", inserted + deleted, shift=inserted - deleted)
    return (
        _with_letter_bitmaps(names_df, "name")
        .select("*", inline(array_distinct(segmentations)))
        .withColumn("inserted", _explode_range("name_spare"))
        .withColumn("deleted", _explode_range("match_spare"))
        .select(
            *names_df.columns,
            "name_any",
            "name_odd",
            "name_spare",
            "match_spare",
            join_key,
        )
    )


def generate_candidate_name_pairs(
    names_df: DataFrame, candidates_df: DataFrame, threshold: int
) -> DataFrame:
    """Return a superset of the pairs whose ``name`` and ``match`` meet ``threshold``. It may contain duplicates."""
    is_short = F.length("name") <= MAX_SHORT_NAME_LENGTH
    match_length = F.length("match")

    def join_short_names() -> DataFrame:
        segments_df = _pieces(
            candidates_df.filter(
                min_match_length(match_length, threshold) <= MAX_SHORT_NAME_LENGTH
            ),
            threshold,
        )
        joined_df = salted_join(
            segment_lookup_keys(names_df.filter(is_short), threshold),
            segments_df,
            "piece_key",
            *names_df.columns,
        )
        return joined_df.filter(_LETTER_BITMAP_FILTER).select(
            *names_df.columns, *candidates_df.columns
        )

    def join_long_names() -> list[DataFrame]:
        long_names_df = names_df.filter(~is_short)
        is_long_enough = match_length >= min_match_length(
            lit(MAX_SHORT_NAME_LENGTH + 1), threshold
        )
        return (
            []
            if long_names_df.isEmpty()
            else [
                prefix_filter_join(
                    long_names_df, candidates_df.filter(is_long_enough), threshold
                )
            ]
        )

    short_pairs_df, long_pair_dfs = run_concurrently(
        names_df.sparkSession, join_short_names, join_long_names
    )
    return union_all([short_pairs_df, *long_pair_dfs])


def find_similar_names(
    names_df: DataFrame, candidates_df: DataFrame, threshold: int
) -> DataFrame:
    """Return all pairs of ``names_df.name`` and ``candidates_df.match`` whose ``name_ratio`` is at least ``threshold``.

    Both columns must hold distinct non-null strings; other columns are passed through. False positives grow with both
    inputs, so each pair is scored in the task that generates it, and only those that meet the threshold are shuffled.
    """
    pairs_df = generate_candidate_name_pairs(names_df, candidates_df, threshold)
    scored_df = pairs_df.withColumn(
        "name_ratio", similarity(TextComparator.ratio, "name", "match")
    )
    return (
        prevent_filter_pushdown(scored_df, "name_ratio")
        .filter(col("name_ratio") >= threshold)
        .distinct()
    )
