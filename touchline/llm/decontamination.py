"""Detect benchmark contamination in a corpus, including lightly edited or partially quoted items.

The benchmark is sized and sent to the executors, so the documents are scanned once and not shuffled. A benchmark too
large for one task is split into shards, with one scan per shard. Each shard's matches are then materialised before the
next shard is collected, so only one is in memory at a time and only the matches are shuffled.
"""

import math
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from touchline.functions.expressions import sum_or_zero
from touchline.llm.batches import (
    apply_text_kernel,
    temp_column_name,
    sanitize_text,
    expand_struct,
)
from touchline.llm.qgram_filter import MatchRule, PassageIndex
from touchline.operators.frames import (
    broadcast_if_small,
    prevent_filter_pushdown,
    materialize,
    union_all,
)

# Benchmark characters searched per scan. At this size a task needs a few hundred megabytes of memory.
SCAN_CHARS = 1 << 23
# Per-item overhead added to the text length.
_ITEM_CHARS = 16
_MATCHES = "ARRAY<STRUCT<item_id: BIGINT, start: INT, end: INT, edits: INT>>"


def _build_search_column(items: DataFrame, rule: MatchRule, text_col: str) -> Column:
    shard = items.distinct().toArrow()
    index = PassageIndex(
        shard["item_id"].to_pylist(), shard["text"].combine_chunks(), rule
    )
    return apply_text_kernel(index.search, f"matches {_MATCHES}", text_col)


def _with_stored_matches(
    docs: DataFrame, search_cols: Iterable[Column], key: Column, name: str
) -> DataFrame:
    """Materialise the matches of each search and add them all as column ``name``, which is null if there are none."""
    scans = (
        prevent_filter_pushdown(
            docs.select(key.alias("key"), search.alias("found")), "found"
        )
        for search in search_cols
    )
    shard_matches = [
        materialize(scan.select("key", explode("found.matches"))) for scan in scans
    ]
    if not shard_matches:
        return docs.withColumn(name, lit(None).cast(_MATCHES))
    join_col = temp_column_name(docs, "key")
    matches_by_key = (
        union_all(shard_matches)
        .groupBy(col("key").alias(join_col))
        .agg(collect_set("col").alias(name))
    )
    return (
        docs.withColumn(join_col, key)
        .join(broadcast_if_small(matches_by_key), join_col, "left")
        .drop(join_col)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns locating passages from ``benchmark`` (item_id, text) in each text.

    Each match has the ``item_id``, 0-based ``start`` and ``end`` code point offsets (end exclusive), and the minimum
    ``edits`` of any passage in it. Overlapping matches of the same item are merged. Matching ignores case and the type
    and amount of whitespace, and texts are not truncated. Null or empty texts and items never match, and an empty
    benchmark flags nothing. Identical items are reported separately. All rows are kept, even with null or duplicate
    ids, and empty input gives empty output. Other columns pass through, unless replaced by an output of the same name.
    """
    items = benchmark.select(
        col("item_id").cast("BIGINT"), sanitize_text("text").alias("text")
    )
    (total_chars,) = items.agg(sum_or_zero(length("text") + _ITEM_CHARS)).first()
    num_shards = max(math.ceil(total_chars / SCAN_CHARS), 1)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    search_cols = (
        _build_search_column(items.filter(shard_id == i), rule, text_col)
        for i in range(num_shards)
    )
    # The id hash spreads duplicate texts across tasks, and the text hash distinguishes rows that share an id.
    join_key = struct(
        xxhash64(id_col).alias("of_id"), xxhash64(text_col).alias("of_text")
    )
    prior_matches_col = temp_column_name(docs, "earlier")
    searched = expand_struct(
        _with_stored_matches(
            docs, islice(search_cols, num_shards - 1), join_key, prior_matches_col
        ),
        next(search_cols),
    )
    matches = sort_array(concat("matches", coalesce(prior_matches_col, array())))
    return (
        searched.withColumn("matches", matches)
        .withColumn("contaminated", size("matches") > 0)
        .drop(prior_matches_col)
    )
