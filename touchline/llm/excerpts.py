"""Co-locate candidate duplicate passages in a corpus and remove the duplicate spans.

Winnowing assigns each window of a text one *anchor* (minimiser): the n-gram in it with the lowest hash. Identical
windows have the same anchor, and adjacent windows usually do. An *excerpt* is the text covered by consecutive windows
that share an anchor. Both exact deduplicators follow these steps, and differ only in how they match excerpts:

1. Shuffle only the anchor hashes to find those that occur more than once (*seeds*). Other windows cannot be duplicates.
2. Shuffle the excerpts of the seeds by anchor, and match them one shard at a time.
3. Join the duplicate spans back to their documents. Steps 2 and 3 share a single shuffle of the texts.

Hashes only select candidates for comparison, so results are exact. Skewed anchors cannot overload a task: identical
excerpts are deduplicated map-side, and the windows of a hot anchor are partitioned individually by their own hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from touchline.errors import ConfigurationError
from touchline.functions.expressions import sum_or_zero
from touchline.llm.arrays import (
    Ragged,
    merge_spans,
    offsets_to_segment_ids,
    run_offsets,
    sums,
)
from touchline.llm.batches import (
    columns_to_numpy,
    iter_sorted_groups,
    map_batches,
    rebatch,
    sanitize_text,
    text_chunk_slices,
)
from touchline.llm.units import Bytes, Words, slice_units, window_starts
from touchline.operators.frames import (
    collect_at_most,
    materialize_with_metrics,
    task_count,
)

# Maximum text bytes per task. A task's shuffle reads and writes of excerpts are several times this size.
TASK_BYTES = 32 << 20
# Number of excerpts deduplicated together before the shuffle, and the average number per shard after it.
SHARD_EXCERPTS = 1 << 15
# An anchor is hot if its document count exceeds both this threshold and the average number of seeds per task.
LEAST_HOT_DOCUMENTS = 256

_WINNOWED_BYTES = 1 << 17
SPANS = "id BIGINT, digest INT, start INT, length INT"
_EXCERPTS = f"{SPANS}, route BIGINT, lead INT, echoes ARRAY<INT>, text BINARY"

# Takes a shard's excerpts in corpus order, and yields the spans that duplicate an earlier window.
ExcerptMatcher = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def _expand_occurrences(
    excerpts: pa.RecordBatch, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``rows`` and the start of every occurrence of those rows, including their ``echoes``."""
    echoes = Ragged.of_lists(excerpts["echoes"]).take(rows)
    parent_indices = np.concatenate(
        [np.arange(len(rows)), offsets_to_segment_ids(echoes.offsets)]
    )
    return parent_indices, np.asarray(excerpts["start"])[rows[parent_indices]] + np.pad(
        echoes.values, (len(rows), 0)
    )


def get_merged_spans(
    excerpts: pa.RecordBatch, rows: np.ndarray, offset: ArrayLike, length: ArrayLike
) -> pa.RecordBatch:
    """Merge the spans of ``length`` units that start ``offset`` units into the given rows of sorted excerpts."""
    ids, digests = columns_to_numpy(excerpts, "id", "digest")
    parent_indices, starts = _expand_occurrences(excerpts, rows)
    rows, offset, length = (
        array[parent_indices] for array in np.broadcast_arrays(rows, offset, length)
    )
    first_indices, ends = merge_spans(
        offsets_to_segment_ids(run_offsets(ids, digests))[rows],
        starts + offset,
        starts + offset + length,
    )
    rows, starts = rows[first_indices], (starts + offset)[first_indices]
    return pa.record_batch(
        {
            "id": ids[rows],
            "digest": digests[rows],
            "start": starts,
            "length": ends - starts,
        }
    )


def get_excerpt_spans(excerpts: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """Return the merged spans of the excerpts selected by ``mask``."""
    return get_merged_spans(
        excerpts, np.flatnonzero(mask), 0, np.asarray(excerpts["length"])[mask]
    )


def first_row_per_class(class_ids: np.ndarray) -> np.ndarray:
    """Map each row to the first row of its class. Class ids must be assigned in order of first appearance."""
    return run_offsets(np.maximum.accumulate(class_ids))[class_ids]


@dataclass(frozen=True)
class WinnowingConfig:
    """The ``window`` and ``anchor`` sizes in ``units``, and whether duplicates within a document count."""

    units: type[Words] | type[Bytes]
    window: int
    anchor: int
    within_document: bool

    def _runs(self, units: Words | Bytes) -> dict[str, np.ndarray]:
        """Return the row, first unit, length, anchor hash and anchor offset of each run of windows with one anchor."""
        hashes = units.grams(self.anchor)
        windows = window_starts(units, self.window).values
        # Pack the position into the low 32 bits so the minimum also gives the argmin. The leftmost position wins ties.
        minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        grams_per_window = self.window - self.anchor + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        window_anchors = minima.astype(np.uint32)[windows]
        run_bounds = run_offsets(window_anchors)
        run_starts = windows[run_bounds[:-1]]
        anchor_positions = window_anchors[run_bounds[:-1]]
        return {
            "row": units.offsets.searchsorted(run_starts, "right") - 1,
            "first": run_starts,
            "length": np.diff(run_bounds) + self.window - 1,
            "route": hashes[anchor_positions].view(np.int64),
            "lead": anchor_positions - run_starts,
        }

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Yield each batch's distinct anchors, plus a ``known`` seed per document for anchors repeated in the batch."""
        for batch in batches:
            chunk_results = []
            for chunk in text_chunk_slices(batch["text"], _WINNOWED_BYTES):
                runs = self._runs(self.units(Ragged.of_texts(batch["text"][chunk])))
                chunk_results.append(
                    (runs["route"], np.asarray(batch["id"][chunk])[runs["row"]])
                )
            anchors, ids = map(np.concatenate, zip(*chunk_results))
            class_ids = pd.factorize(anchors)[0]
            order_keys = self._order(ids)
            first_rows = first_row_per_class(class_ids)
            is_known = (
                np.bincount(class_ids, order_keys != order_keys[first_rows])[class_ids]
                > 0
            )
            is_known &= ~pd.Index(
                class_ids << 32 | offsets_to_segment_ids(run_offsets(ids))
            ).duplicated()
            for known, mask in (False, first_rows == np.arange(len(first_rows))), (
                True,
                is_known,
            ):
                yield {
                    "anchor": anchors[mask],
                    "id": ids[mask],
                    "known": np.full(mask.sum(), known),
                }

    def _order(self, ids: np.ndarray) -> np.ndarray:
        """Return ordering keys for rows in corpus order. Rows with equal keys do not count as mutual duplicates."""
        return np.arange(len(ids)) if self.within_document else ids

    def excerpts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's excerpts, limited to its ``seeds`` if given. ``lead`` is the anchor offset in units."""
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _WINNOWED_BYTES):
                docs = batch[chunk]
                units = self.units(Ragged.of_texts(docs["text"]))
                runs = pa.record_batch(self._runs(units))
                if "seeds" in docs.schema.names:
                    runs = runs.filter(np.isin(runs["route"], docs["seeds"].flatten()))
                for run_batch in rebatch([runs], SHARD_EXCERPTS):
                    row, first_unit, length = columns_to_numpy(
                        run_batch, "row", "first", "length"
                    )
                    start = first_unit - units.offsets[row]
                    null_echoes = pa.nulls(len(row), pa.list_(pa.int32()))
                    location_cols = {
                        "id": docs["id"].take(row),
                        "digest": docs["digest"].take(row),
                        "start": start,
                    }
                    anchor_cols = {
                        "length": length,
                        "route": run_batch["route"],
                        "lead": run_batch["lead"],
                        "echoes": null_echoes,
                    }
                    yield pa.record_batch(
                        location_cols
                        | anchor_cols
                        | {"text": slice_units(units, first_unit, length).to_binary()}
                    )

    def _single_windows(self, excerpts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for batch in rebatch([excerpts], max(SHARD_EXCERPTS // self.window, 1)):
            units = self.units(Ragged.of_texts(batch["text"]))
            windows = window_starts(units, self.window)
            first_unit = windows.values
            row = offsets_to_segment_ids(windows.offsets)
            yield _replace_columns(
                batch.drop_columns("text").take(row),
                start=np.asarray(batch["start"])[row] + first_unit - units.offsets[row],
                length=np.full_like(first_unit, self.window),
                route=units.grams(self.window)[first_unit].view(np.int64),
                lead=np.zeros_like(first_unit),
                text=slice_units(units, first_unit, self.window).to_binary(),
            )

    def _settle_copies(
        self, excerpts: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Deduplicate a batch, returning the duplicate spans (as rows with null text) and the distinct excerpts.

        Without ``within_document``, a document's identical excerpts get the same result as the first one, so they are
        stored as relative offsets in its ``echoes``.
        """
        ids, digests, starts = columns_to_numpy(excerpts, "id", "digest", "start")
        first_rows = first_row_per_class(
            excerpts["text"].dictionary_encode().indices.to_numpy()
        )
        rows = np.arange(len(ids))
        is_duplicate = self._order(ids) > self._order(ids)[first_rows]
        spans = get_excerpt_spans(excerpts, is_duplicate)
        duplicates = _replace_columns(
            spans,
            route=spans["id"],
            **dict.fromkeys(("lead", "echoes", "text"), pa.nulls(len(spans))),
        )

        parent_indices, occurrence_starts = _expand_occurrences(
            excerpts, rows[~is_duplicate]
        )
        canonical_rows = np.where(digests == digests[first_rows], first_rows, rows)[
            ~is_duplicate
        ][parent_indices]
        deltas = occurrence_starts - starts[canonical_rows]
        output_rows = canonical_rows[deltas == 0]
        order = np.argsort(canonical_rows, kind="stable")
        order = order[deltas[order] != 0]
        echoes = Ragged(
            deltas[order].astype(np.int32),
            canonical_rows[order].searchsorted(np.append(output_rows, len(rows))),
        )
        return duplicates, _replace_columns(
            excerpts.take(output_rows), echoes=echoes.to_lists()
        )

    def combined(
        self, excerpts: Iterable[pa.RecordBatch], hot_anchors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Combine map-side: yield local duplicate spans and the remaining excerpts, splitting hot ones into windows."""
        for batch in rebatch(excerpts, SHARD_EXCERPTS):
            duplicates, distinct = self._settle_copies(batch)
            is_hot = np.isin(distinct["route"], hot_anchors)
            yield from (duplicates, distinct.filter(~is_hot))
            for windows in rebatch(
                self._single_windows(distinct.filter(is_hot)), SHARD_EXCERPTS
            ):
                yield from self._settle_copies(windows)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Merge each document's ``spans`` and remove them from its text."""
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["text"])
        ):
            texts = Ragged.of_texts(docs["text"])
            units = self.units(texts)
            row = np.repeat(
                np.arange(len(docs)), docs["spans"].value_lengths().fill_null(0)
            )
            start, length = (
                np.asarray(docs["spans"].flatten().field(name))
                for name in ("start", "length")
            )
            first_indices, end = merge_spans(row, start, start + length)
            row = row[first_indices]
            start = start[first_indices]
            span_offsets = row.searchsorted(np.arange(len(docs) + 1))
            removed_starts, removed_ends = units.byte_range(
                units.offsets[row] + start, end - start
            )
            kept_starts = np.sort(np.concatenate([texts.offsets[:-1], removed_ends]))
            kept_ends = np.sort(np.concatenate([removed_starts, texts.offsets[1:]]))
            kept_slices = Ragged.of_slices(
                texts.values, kept_starts, kept_ends - kept_starts
            )
            yield {
                "id": docs["id"],
                "n_units": np.diff(units.offsets),
                "n_removed": sums(end - start, span_offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets,
                    pa.StructArray.from_arrays([start, end], ["start", "end"]),
                ),
                "kept": kept_slices.joined(
                    span_offsets + np.arange(len(docs) + 1)
                ).to_binary(),
            }


def _replace_columns(batch: pa.RecordBatch, **columns: ArrayLike) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


class PartitionedCorpus:
    """Documents partitioned by id, with a size-based partition count. ``digest`` distinguishes texts sharing an id."""

    def __init__(
        self, docs: DataFrame, winnowing: WinnowingConfig, id_col: str, text_col: str
    ):
        if not 1 <= winnowing.anchor <= winnowing.window:
            raise ConfigurationError(
                "An anchor must have at least one unit, and at most as many as a window."
            )
        self.winnowing = winnowing
        (total_bytes,) = docs.agg(sum_or_zero(octet_length(text_col))).first()
        self.tasks = max(
            task_count(docs.sparkSession), math.ceil(total_bytes / TASK_BYTES)
        )
        self._texts = docs.select(
            col(id_col).cast("BIGINT").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        keyed = self._texts.withColumn("key", coalesce("id", xxhash64("text")))
        self._dealt = keyed.repartition(self.tasks, "key").withColumn(
            "digest", F.hash("text")
        )

    def seeds(self) -> tuple[DataFrame, int]:
        """Return each document's anchors that occur more than once in the corpus, and their total count."""
        # Task output depends on batch contents, so sort to keep retries after an executor loss deterministic.
        sorted_docs = self._texts.where("id IS NOT NULL").sortWithinPartitions(
            "id", "text"
        )
        anchors = map_batches(
            sorted_docs,
            self.winnowing.anchors,
            "anchor BIGINT, id BIGINT, known BOOLEAN",
        )
        # Known seeds need not be co-located, so each anchor sends at most one row per batch to its partition.
        anchor_count = count("*").over(
            Window.partitionBy("anchor", when(col("known"), col("id")))
        )
        repeated_anchors = anchors.withColumn(
            "is_seed", col("known") | (anchor_count > 1)
        ).where("is_seed")
        seeds = repeated_anchors.groupBy(col("id").alias("key")).agg(
            collect_set("anchor").alias("seeds")
        )
        seeds, metrics = materialize_with_metrics(
            seeds, total=sum_or_zero(size("seeds"))
        )
        return seeds, metrics["total"]

    def hot_anchors(self, seeds: DataFrame, total: int) -> list[int]:
        """Return skewed anchors with more seeds than the per-task average. There are always fewer than ``tasks``."""
        counts = (
            seeds.select(explode("seeds").alias("anchor")).groupBy("anchor").count()
        )
        hot_counts = counts.where(
            col("count") > max(total / self.tasks, LEAST_HOT_DOCUMENTS)
        )
        return [
            row.anchor for row in collect_at_most(hot_counts, self.tasks, "hot anchors")
        ]

    def excerpts(self, seeds: DataFrame | None, hot_anchors: list[int]) -> DataFrame:
        """Return the excerpts of ``seeds``, or all excerpts if None. Rows with null text are known duplicate spans."""
        winnowing = self.winnowing
        hot_anchor_array = np.array(hot_anchors, np.int64)

        def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator:
            non_null_batches = (
                batch.drop_null() if batch["id"].null_count else batch
                for batch in batches
            )
            return winnowing.combined(
                winnowing.excerpts(non_null_batches), hot_anchor_array
            )

        row_number = F.row_number().over(
            Window.partitionBy("key", "digest").orderBy("id")
        )
        docs = self._dealt.withColumn("copy", row_number).where("copy = 1")
        docs = docs if seeds is None else docs.join(seeds.hint("merge"), "key")
        return map_batches(
            docs.sortWithinPartitions("key", "digest"), excerpts, _EXCERPTS
        )

    def repeats(self, matcher: ExcerptMatcher) -> DataFrame:
        """Return the duplicate spans found by running ``matcher`` on the excerpts of all seeds."""
        seeds, total = self.seeds()
        num_shards = max(math.ceil(total / self.tasks / SHARD_EXCERPTS), 1)
        partitioned = self.excerpts(seeds, self.hot_anchors(seeds, total)).repartition(
            self.tasks, "route"
        )
        partitioned = partitioned.withColumn(
            "shard", when(isnull("text"), -1).otherwise(pmod("route", lit(num_shards)))
        )

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (shard,), shard_batches in iter_sorted_groups(batches, "shard"):
                yield from shard_batches if shard < 0 else matcher(shard_batches)

        return map_batches(
            partitioned.sortWithinPartitions("shard", "id", "digest", "start"),
            match,
            SPANS,
        )

    def without(self, spans: DataFrame) -> DataFrame:
        """Remove ``spans``, returning ``id``, ``n_units``, ``n_removed``, merged ``spans`` and the ``kept`` bytes."""
        spans_by_doc = spans.groupBy(col("id").alias("key")).agg(
            collect_list(struct("digest", "start", "length")).alias("spans")
        )
        docs = self._dealt.join(spans_by_doc.hint("merge"), "key", "left")
        matching_spans = F.filter("spans", lambda span: span["digest"] == col("digest"))
        schema = "id BIGINT, n_units BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"
        return map_batches(
            docs.select("id", "text", matching_spans.alias("spans")),
            self.winnowing.cut,
            schema,
        )
