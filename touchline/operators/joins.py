"""Equi-joins that keep partitions balanced when join keys are skewed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from touchline.functions.expressions import constant, named
from touchline.operators.frames import (
    Sized,
    broadcast_if_small,
    materialize_with_size,
    ensure_sized,
    task_count,
)

# Target number of probe rows per key for a single ``salted_join`` task.
BLOCK_ROWS = 1024
# Maximum number of 64-bit words in a Bloom filter, so it can be broadcast regardless of the number of keys.
SIEVE_WORDS = 1 << 20


class Bucketed(NamedTuple):
    """A stored table split into non-skewed rows bucketed by ``key`` (``even``) and any hot-key rows (``hot``)."""

    key: str
    even: DataFrame
    hot: DataFrame | None

    def join(self, table: DataFrame) -> DataFrame:
        """Inner-join a table with one row per key. If co-bucketed, only its hot-key rows are shuffled or broadcast."""
        joined = self.even.join(table, self.key)
        if self.hot is None:
            return joined
        return joined.union(
            lookup_join(
                self.hot,
                semi_join(table, self.hot, self.key),
                self.key,
                struct("*"),
                "inner",
            )
        )


def to_dataframe(table: DataFrame | Bucketed) -> DataFrame:
    """Return the table as a single DataFrame, including any hot-key rows."""
    if isinstance(table, Bucketed):
        return table.even if table.hot is None else table.even.union(table.hot)
    return table


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Sized,
    key: str,
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table that has one row, or a small bounded number of rows, per ``key``. Null keys never match.

    A small table is broadcast. Otherwise a single-column scan of ``rows`` finds every hot key (one with more than a
    task's share of the rows), returning at most as many candidates as there are tasks. Rows with those keys, including
    null, are salted across all tasks by ``spread_by``, and the matching lookup rows are replicated for each salt.
    """
    table = ensure_sized(table)
    if table.is_small:
        return rows.join(table.for_join(), key, how)
    num_tasks = task_count(rows.sparkSession)
    key_hash = xxhash64(col(key).cast("STRING"))
    (hot_hashes,) = (
        rows.select(key_hash.alias("route"))
        .freqItems(["route"], max(1 / num_tasks, 1e-4))
        .first()
    )
    num_salts = when(
        array_contains(constant(hot_hashes, "ARRAY<BIGINT>"), key_hash), 8 * num_tasks
    ).otherwise(1)
    salted = rows.withColumn("_salt", hash_salt(num_salts, spread_by))
    replicated = table.rows.withColumn("_salt", explode_salts(num_salts))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys``. Avoids shuffling ``rows`` when the keys can be broadcast."""
    return lookup_join(rows, keys.select(key).distinct(), key, struct("*"), "inner")


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys``, plus some false positives, without shuffling ``rows``.

    Uses a single-hash Bloom filter with a false positive rate of about 1.5% per million keys. Apply it before an exact
    join to discard most non-matching rows.
    """
    key_hash = xxhash64(col(key).try_cast(dict(rows.dtypes)[key]))
    word = pmod(shiftright(key_hash, 6), SIEVE_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("BIGINT"), key_hash.bitwiseAND(63).cast("INT")
    )
    bloom = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def hash_salt(parts: Column, *columns: Column | str) -> Column:
    """Return a salt in ``[0, parts)`` derived from the hash of ``columns``."""
    return pmod(F.hash(*columns), parts)


def explode_salts(parts: Column) -> Column:
    """Replicate a row for each salt in ``[0, parts)``, so it matches any salt on the other side of the join."""
    return explode(sequence(lit(0), parts - 1))


def salted_join(
    probes: DataFrame, index: DataFrame, key: str, *spread_by: str
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, salting hot keys.

    A small probe side is broadcast to avoid shuffling the index. Otherwise a key's cost is the product of its row
    counts on both sides, so it can be expensive long before it looks skewed by byte size. Each key's probes are salted
    by ``spread_by`` into blocks of about ``BLOCK_ROWS``, and its index rows are replicated to every block. A Bloom
    filter first prunes index rows with no matching probe.
    """
    sized = materialize_with_size(probes)
    if sized.is_small:
        return index.join(sized.for_join(), key)
    block_counts = sized.rows.groupBy(key).agg(
        ceil(count("*") / BLOCK_ROWS).alias("_blocks")
    )
    hot_keys = broadcast_if_small(block_counts.filter("_blocks > 1"))
    num_salts = coalesce("_blocks", lit(1))
    salted = (
        sized.rows.join(hot_keys, key, "left")
        .withColumn("_salt", hash_salt(num_salts, *spread_by))
        .drop("_blocks")
    )
    pruned_index = bloom_filter_by_keys(index, sized.rows, key)
    replicated = (
        pruned_index.join(hot_keys, key, "left")
        .withColumn("_salt", explode_salts(num_salts))
        .drop("_blocks")
    )
    return replicated.join(salted.hint("merge"), [key, "_salt"]).drop("_salt")


def tiled_join(
    probes: DataFrame, index: DataFrame, key: str, index_rows: str
) -> DataFrame:
    """Join like ``salted_join``, for keys that may also be skewed in the index.

    ``index_rows`` names the probe column holding the index row count for its key. Both sides of a key are salted into
    blocks of about ``BLOCK_ROWS``, and each pair of blocks is joined as a separate tile. Index rows with no matching
    probe are dropped first.
    """
    sized = materialize_with_size(probes)
    if sized.is_small:
        return index.join(sized.for_join(), key)
    probe_blocks = col("_across")
    index_blocks = col("_down")
    block_counts = {
        "_across": ceil(count("*") / BLOCK_ROWS),
        "_down": ceil(F.max(index_rows) / BLOCK_ROWS),
    }
    tile_layout = materialize_with_size(
        sized.rows.groupBy(key).agg(*named(block_counts))
    )
    probe_salts = {
        "_column": hash_salt(probe_blocks, *probes.columns),
        "_row": explode_salts(index_blocks),
    }
    index_salts = {
        "_column": explode_salts(probe_blocks),
        "_row": hash_salt(index_blocks, *index.columns),
    }
    salted_probes, salted_index = (
        lookup_join(side, tile_layout, key, struct("*"), "inner").select(
            *side.columns, *named(salts)
        )
        for side, salts in ((sized.rows, probe_salts), (index, index_salts))
    )
    return salted_index.join(salted_probes.hint("merge"), [key, *probe_salts]).drop(
        *probe_salts
    )
