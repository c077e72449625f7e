"""A persistent suffix array index for incremental deduplication of a corpus that arrives in batches.

Each level is a table with one suffix array per shard. Adding a batch reads every level, but writes only the level that
the batch and the lowest levels are merged into. The shard count doubles as the index grows. A level written with fewer
shards is resharded on read, which preserves suffix order and so needs no re-sorting.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.expressions import sum_columns, sum_or_zero
from touchline.llm.arrays import Ragged, lengths_to_offsets, offsets_to_segment_ids
from touchline.llm.batches import map_batches, rebatch
from touchline.llm.excerpts import SPANS, PartitionedCorpus, WinnowingConfig
from touchline.llm.suffix_arrays import SuffixArrayLevels, SuffixArray
from touchline.llm.suffix_dedup import (
    BATCH_EXCERPTS,
    index_all_suffixes,
    remove_byte_spans,
)
from touchline.llm.units import Bytes
from touchline.operators.frames import (
    create_local_df,
    materialize_with_metrics,
    union_all,
)
from touchline.sources.store import Store

# The shard count doubles when the mean shard size, summed across levels, exceeds this threshold.
SHARD_BYTES = 8 << 20

_STATE_TABLE = "suffix_index"
_LEVEL_TABLE = "suffix_level_{}"
_STATE = "level_bytes ARRAY<BIGINT>, shards INT, min_bytes INT, anchor_bytes INT, hot_anchors ARRAY<BIGINT>"
_CELLS = ("text", "starts", "routes", "lengths")
_LEVEL = f"shard BIGINT, level INT, {' BINARY, '.join(_CELLS)} BINARY"


class _Shard(NamedTuple):
    """A suffix array over concatenated excerpts, with each excerpt's routing key and length."""

    array: SuffixArray
    routes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_row(cls, row: dict, depth: int) -> "_Shard":
        starts, routes, lengths = (
            np.frombuffer(row[column], np.int64) for column in _CELLS[1:]
        )
        return cls(
            SuffixArray(np.frombuffer(row["text"], np.uint8), starts, depth),
            routes,
            lengths,
        )

    def to_row(self, shard: int, level: int) -> dict:
        int_arrays = (
            values.astype(np.int64)
            for values in (self.array.starts, self.routes, self.lengths)
        )
        serialized = {
            column: [values.tobytes()]
            for column, values in zip(
                _CELLS, (self.array.text, *int_arrays), strict=True
            )
        }
        return {"shard": [shard], "level": [level], **serialized}

    def merged(self, newer: "_Shard") -> "_Shard":
        routes = np.append(self.routes, newer.routes)
        lengths = np.append(self.lengths, newer.lengths)
        return _Shard(self.array.merged(newer.array), routes, lengths)

    def dealt(self, shards: int) -> Iterator[tuple[int, "_Shard"]]:
        """Partition into ``shards`` by routing key, dropping excerpts whose suffixes were all duplicates."""
        texts = Ragged(self.array.text, lengths_to_offsets(self.lengths))
        starts = self.array.starts
        excerpt_ids = offsets_to_segment_ids(texts.offsets)[starts]
        target_shards = self.routes[excerpt_ids] % shards
        shard_ids, counts = np.unique(target_shards, return_counts=True)
        for shard, suffixes in zip(
            shard_ids.tolist(),
            np.split(np.argsort(target_shards, kind="stable"), counts.cumsum()),
        ):
            used_ids, local_ids = np.unique(excerpt_ids[suffixes], return_inverse=True)
            shard_texts = texts.take(used_ids)
            new_starts = (
                starts[suffixes]
                + (shard_texts.offsets[:-1] - texts.offsets[used_ids])[local_ids]
            )
            yield shard, _Shard(
                SuffixArray(shard_texts.values, new_starts, self.array.depth),
                self.routes[used_ids],
                shard_texts.lengths,
            )


def _reshard(stored: DataFrame, depth: int, shards: int) -> DataFrame:
    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from (
                part.to_row(shard, row["level"])
                for shard, part in _Shard.of_row(row, depth).dealt(shards)
            )

    return map_batches(stored, split_shards, _LEVEL)


def _add_to_shard(
    depth: int,
    shards: int,
    new_level: int,
    schema: pa.Schema,
    excerpts: pa.Table,
    stored: pa.Table,
) -> pa.Table:
    """Return the duplicate spans of a shard's new excerpts, plus a row with its suffix array for ``new_level``."""
    stored_levels = {
        row["level"]: _Shard.of_row(row, depth) for row in stored.to_pylist()
    }
    levels = SuffixArrayLevels(
        depth, older=[part.array for part in stored_levels.values()]
    )
    sorted_excerpts = excerpts.sort_by(
        [(column, "ascending") for column in ("id", "digest", "start")]
    )
    rows = [
        index_all_suffixes(levels, batch)
        for batch in rebatch(sorted_excerpts.to_batches(), BATCH_EXCERPTS)
    ]
    to_merge = [part for level, part in stored_levels.items() if level < new_level]
    if levels.arrays:
        # Merge from the highest level down, since it holds the earliest excerpts.
        new_array = reduce(
            SuffixArray.merged,
            (levels.arrays[level] for level in sorted(levels.arrays, reverse=True)),
        )
        to_merge.append(
            _Shard(
                new_array,
                np.asarray(sorted_excerpts["route"]),
                np.asarray(pc.binary_length(sorted_excerpts["text"])),
            )
        )
    if to_merge:
        rows += [
            part.to_row(shard, new_level)
            for shard, part in reduce(_Shard.merged, to_merge).dealt(shards)
        ]
    return pa.concat_tables(
        [schema.empty_table(), *map(pa.table, rows)], promote_options="permissive"
    ).cast(schema)


class SuffixIndex:
    """An index of every substring of length ``min_bytes`` in the batches added so far, persisted in ``store``.

    The first batch fixes the settings and the set of hot anchors; substrings of any other anchor stay co-located. Each
    task holds one shard of every level at a time. The shard count starts at ``shards`` and grows with the index to stay
    within ``SHARD_BYTES``.
    """

    def __init__(
        self,
        store: Store,
        shards: int = 8,
        *,
        min_bytes: int = 100,
        anchor_bytes: int = 24,
    ):
        self._store = store
        self._initial_state = ([], shards, min_bytes, anchor_bytes, None)

    def add(
        self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index a batch and deduplicate it as ``remove_repeated_bytes`` would if all previous batches preceded it.

        The index is updated atomically. An empty batch returns no rows.
        """
        store, spark = self._store, self._store.spark
        state = (
            store.read(_STATE_TABLE).first()
            if store.has(_STATE_TABLE)
            else self._initial_state
        )
        level_bytes, shards, min_bytes, anchor_bytes, hot_anchors = state
        corpus = PartitionedCorpus(
            docs,
            WinnowingConfig(Bytes, min_bytes, anchor_bytes, within_document=True),
            id_col,
            text_col,
        )
        if hot_anchors is None:
            hot_anchors = corpus.hot_anchors(*corpus.seeds())
        indexed_size = length("text") + 8 * (length("text") - min_bytes + 1)
        excerpts, batch_metrics = materialize_with_metrics(
            corpus.excerpts(None, hot_anchors), size=sum_or_zero(indexed_size)
        )
        while (
            sum(filter(None, level_bytes)) + batch_metrics["size"]
            > shards * SHARD_BYTES
        ):
            shards *= 2

        # Merge the batch and the lowest levels into the first empty level, like a carry in a binary counter.
        active_levels = [
            level for level, size in enumerate(level_bytes) if size is not None
        ]
        new_level = [*level_bytes, None].index(None)
        stored = union_all(
            [
                create_local_df(spark, [], _LEVEL),
                *(store.read(_LEVEL_TABLE.format(n)) for n in active_levels),
            ]
        )
        stored = _reshard(stored, min_bytes, shards)
        sharded_df = excerpts.where("text IS NOT NULL").withColumn(
            "shard", pmod("route", lit(shards))
        )
        schema = StructType.fromDDL(f"{SPANS}, {_LEVEL}")
        update_shard = partial(
            _add_to_shard, min_bytes, shards, new_level, to_arrow_schema(schema)
        )
        result_df, level_metrics = materialize_with_metrics(
            sharded_df.groupBy("shard")
            .cogroup(stored.groupBy("shard"))
            .applyInArrow(update_shard, schema),
            size=sum_or_zero(sum_columns([length(column) for column in _CELLS])),
        )

        level_bytes = [
            *[None] * new_level,
            level_metrics["size"],
            *level_bytes[new_level + 1 :],
        ]
        state = create_local_df(
            spark, [(level_bytes, shards, min_bytes, anchor_bytes, hot_anchors)], _STATE
        )
        level_df = result_df.where("level IS NOT NULL").select(*stored.columns)
        store.replace_together(
            {_LEVEL_TABLE.format(new_level): level_df, _STATE_TABLE: state}
        )
        spans = result_df.unionByName(excerpts, allowMissingColumns=True).where(
            "text IS NULL"
        )
        return remove_byte_spans(corpus, spans, id_col)
