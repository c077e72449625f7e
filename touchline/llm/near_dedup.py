"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

1. Exact duplicates are linked to the copy with the lowest id, and only that copy goes through the remaining steps.
2. Texts whose signatures match in a band share a bucket. The member with the most bucket collisions is the bucket's
   *hub*, and all buckets with the same hub form a *star*.
3. Every member of a star is verified against the hub, which resolves a group of near duplicates in linear time.
4. Members still not connected to the hub are verified against the rest of the star, so no edge is missed. If there are
   many, as with pages built from one template, those with too many unshared shingles are pruned first.
5. The clusters are the connected components of the verified edges.

Verification runs in bounded-size tiles that each emit a spanning forest, so no task holds a whole group, candidate
pairs are never materialised, and group sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from touchline.llm.arrays import Ragged, offsets_to_segment_ids
from touchline.llm.batches import (
    columns_to_numpy,
    iter_sorted_groups,
    map_batches,
    apply_text_kernel,
    rebatch,
    sanitize_text,
    text_chunk_slices,
)
from touchline.llm.groups import components, with_group_aggregates
from touchline.llm.prob_minhash import (
    Bags,
    band_keys,
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
)
from touchline.operators.frames import (
    broadcast_if_small,
    materialize,
    materialize_all,
    materialize_with_size,
    task_count,
)
from touchline.operators.joins import explode_salts, lookup_join, hash_salt

# Text bytes per side of a tile. Each text counts as at least _LEAST_BYTES, which also bounds the number of texts.
TILE_BYTES = 2 << 20
_LEAST_BYTES = 2048
# Stars with more than this many members not connected to the hub are pruned by shingle overlap.
CROWDED_STAR = 256
# Rounding tolerances: bounds are summed in single precision, and similarities in double.
_BOUND_SLACK, _SIMILARITY_SLACK = 1e-3, 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed (shares no band) three times in a million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 5

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's LSH bucket key for every band."""
        signatures = compute_signatures(
            Bags.of(texts, self.shingle_words), self.bands * self.band_registers
        )
        keys = band_keys(signatures, self.bands)
        return {
            "buckets": Ragged(
                keys.ravel(), np.arange(len(texts) + 1) * self.bands
            ).to_lists()
        }

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Emit one row per distinct shingle of each text, with its ``weight`` and the text's ``id`` and ``label``."""
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunk_slices(batch["text"])
        ):
            bags = Bags.of(rows["text"], self.shingle_words)
            doc_columns = {
                name: rows[name].take(offsets_to_segment_ids(bags.offsets))
                for name in ("id", "label")
            }
            yield doc_columns | {"shingle": bags.shingles, "weight": bags.weights}

    def _spanning_links(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        """Return verified edges from a tile's probes to its targets, skipping pairs that are already connected."""
        ids, labels, is_target = columns_to_numpy(tile, "id", "label", "is_target")
        bags = Bags.of(tile["text"], self.shingle_words)
        n_probes = np.count_nonzero(~is_target)
        edges = []
        upper_bounds = similarity_bounds(
            bags.part(0, n_probes), bags.part(n_probes, len(tile))
        )
        for probe, is_candidate in enumerate(
            upper_bounds >= self.threshold - _BOUND_SLACK
        ):
            targets = n_probes + np.flatnonzero(is_candidate)
            while len(targets := targets[labels[targets] != labels[probe]]):
                target, targets = targets[0], targets[1:]
                similarity = probability_jaccard(
                    bags.part(probe, probe + 1), bags.part(target, target + 1)
                )
                if similarity >= self.threshold - _SIMILARITY_SLACK:
                    edges.append((ids[probe], ids[target]))
                    labels = np.where(labels == labels[target], labels[probe], labels)
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the verified edges of each tile. Input rows must be sorted by tile, with probes first."""
        tiles = (
            pa.concat_batches(list(rows))
            for _, rows in iter_sorted_groups(batches, "tile")
        )
        return rebatch(map(self._spanning_links, tiles), 1024)


def _verified(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return verified edges from ``is_probe`` members (``a``) to ``is_target`` members (``b``) of the same star."""
    sides = array_compact(
        array(when(col("is_probe"), False), when(col("is_target"), True))
    )
    members = members.withColumn("is_target", explode(sides))
    is_target = col("is_target")
    tile_fraction = least(greatest("size", lit(_LEAST_BYTES)) / TILE_BYTES, lit(1))
    block_counts = {
        "probes": ceil(F.sum(when(~is_target, tile_fraction))),
        "targets": ceil(F.sum(when(is_target, tile_fraction))),
    }
    salted = with_group_aggregates(
        members, "hub", "id", "probes > 0 AND targets > 0", **block_counts
    ).select(
        "*",
        hash_salt(expr("IF(is_target, targets, probes)"), "id", "hub").alias("own"),
        explode_salts(expr("IF(is_target, probes, targets)")).alias("other"),
    )
    tile_key = when(is_target, xxhash64("hub", "other", "own")).otherwise(
        xxhash64("hub", "own", "other")
    )
    tiles = salted.select(tile_key.alias("tile"), "is_target", "id", "label").join(
        texts, "id"
    )
    tiles = tiles.repartition(
        task_count(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "is_target", "id")
    return map_batches(tiles, rule.verify, "a BIGINT, b BIGINT")


def split_stars_by_distance(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Split each star into two smaller stars that still cover every potentially similar pair.

    Let w be the fraction of a text's weight in shingles shared with a text of a different label, and define its
    *excess* as 1 / w - 1. Two texts cannot be similar if their excesses sum to more than 1 / threshold - 1, so every
    similar pair has at least one *close* text, whose excess is at most half that limit.
    """
    shingles = "id BIGINT, label BIGINT, shingle BIGINT, weight DOUBLE"
    shingles = map_batches(
        members.select("id", "label").distinct().join(texts, "id"),
        rule.shingles,
        shingles,
    )
    shared = with_group_aggregates(
        shingles,
        "shingle",
        "id",
        "low != high",
        low=F.min("label"),
        high=F.max("label"),
    )
    excess = col("excess")
    max_excess = 1 / (rule.threshold - _BOUND_SLACK) - 1
    candidates = members.join(
        shared.groupBy("id").agg((1 / F.sum("weight") - 1).alias("excess")), "id"
    )
    substars = candidates.filter(excess <= max_excess).withColumn(
        "of_close", explode(array(lit(True), lit(False)))
    )
    in_close_star = col("of_close")
    is_close = excess <= max_excess / 2
    roles = {
        "is_probe": col("is_probe") & (is_close == in_close_star),
        "is_target": in_close_star | is_close,
    }
    return substars.withColumns(
        {"hub": xxhash64("hub", in_close_star), **roles}
    ).select(*members.columns)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    probe_counts = members.filter("is_probe").groupBy("hub").count()
    large_stars = materialize_with_size(
        probe_counts.filter(col("count") > CROWDED_STAR), stars=count("*")
    )
    if not large_stars.figures["stars"]:
        return members
    flagged = lookup_join(members, large_stars, "hub", spread_by="id")
    small, large = (
        flagged.filter(isnull("count") == is_small).select(*members.columns)
        for is_small in (True, False)
    )
    return materialize(small.union(split_stars_by_distance(large, texts, rule)))


def _shared_buckets(unique_docs: DataFrame) -> DataFrame:
    """Return one row per text and shared bucket, with ``mates`` as the total size of the text's shared buckets."""
    banded = unique_docs.select("id", "size", explode("buckets").alias("bucket"))
    shared = with_group_aggregates(
        banded, "bucket", "id", "members > 1", members=count("*")
    )
    return shared.select(
        "bucket",
        "id",
        "size",
        F.sum("members").over(Window.partitionBy("id")).alias("mates"),
    )


def _near_duplicate_edges(
    unique_docs: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    collisions = materialize(_shared_buckets(unique_docs))
    stars = with_group_aggregates(
        collisions, "bucket", "id", best=F.min(struct(-col("mates"), "id"))
    )
    stars, texts = materialize_all(
        stars.select(col("best.id").alias("hub"), "best", "id", "size").distinct(),
        texts.join(
            broadcast_if_small(collisions.select("id").distinct()), "id", "left_semi"
        ),
    )
    hub_candidates = stars.selectExpr(
        "*", "id AS label", "id = hub AS is_probe", "id != hub AS is_target"
    )
    hub_edges = materialize(_verified(hub_candidates, texts, rule))

    # Label each text with the best hub it matched, so texts with the same label are known to be connected.
    matched = stars.join(hub_edges.toDF("hub", "id"), ["hub", "id"], "left_semi")
    labels = matched.groupBy("id").agg(F.min("best")["id"].alias("label"))
    labelled = stars.join(labels, "id", "left").select(
        "hub", "id", "size", coalesce("label", "id").alias("label")
    )
    hub_label = F.min(when(expr("id = hub"), col("label")))
    pending_stars = with_group_aggregates(
        labelled, "hub", "id", "members > 2", members=count("*"), hub_label=hub_label
    )
    roles = "label NOT IN (hub, hub_label) AS is_probe", "TRUE AS is_target"
    members = materialize(
        pending_stars.filter("id != hub").selectExpr(
            "hub", "id", "size", "label", *roles
        )
    )
    return hub_edges.union(
        _verified(_prune_candidates(members, texts, rule), texts, rule)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's integer id, ``class_id`` (the lowest id in its cluster) and ``is_representative``.

    Two texts are linked if the probability Jaccard similarity of their lower-cased, count-weighted word shingles
    reaches the threshold, and clusters are the connected components. Texts are never truncated. A text shorter than one
    shingle matches only texts with the same words, so null, empty and blank texts form one cluster. Rows that share an
    id are treated as one document. A row with a null id has no cluster and is its own representative. Empty input gives
    empty output. Other columns are not read.
    """
    rows = docs.select(
        col(id_col).cast("BIGINT").alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = rows.filter("id IS NOT NULL")
    buckets = apply_text_kernel(rule.sketch, "buckets ARRAY<BIGINT>", "text")[
        "buckets"
    ].alias("buckets")
    digest = unhex(sha2("text", 256)).alias("digest")
    sketches = materialize(
        texts.select("id", digest, octet_length("text").alias("size"), buckets)
    )
    exact_groups = with_group_aggregates(sketches, "digest", "id", original=F.min("id"))
    edges = _near_duplicate_edges(
        exact_groups.filter("id = original"), texts, rule
    ).union(exact_groups.select("original", "id"))
    return rows.join(components(edges), "id", "left").select(
        col("id").alias(id_col),
        coalesce("lowest", "id").alias("class_id"),
        isnull("lowest").alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster, with the lowest id and all its columns. Rows with a null id are deduplicated by text."""
    clusters = cluster_near_duplicates(docs, rule, id_col=id_col, text_col=text_col)
    duplicate_keys = clusters.filter("NOT is_representative").select(
        col(id_col).alias("key")
    )
    key = coalesce(col(id_col).cast("BIGINT"), xxhash64(text_col))
    text = col("row")[text_col]
    representatives = docs.select(key.alias("key"), struct("*").alias("row")).join(
        duplicate_keys, "key", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(xxhash64(text)))
    return (
        representatives.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
