"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchors are hash-partitioned into blocks and clustered within each block. For each block and candidate shard, a task
streams the candidates through a ``shared_lists.Search`` and returns only the top matches per anchor, which Spark then
merges. The search runs twice: once for positives, then for negatives in each positive's score range. Both are exact.

Candidates are not replicated per block. They are shuffled into shards once, and many blocks reuse that shuffle, each
sorting its own anchors ahead of the candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
)

from touchline.errors import ConfigurationError
from touchline.functions.expressions import constant, record, sum_or_zero
from touchline.llm.batches import iter_sorted_groups, map_batches, rebatch
from touchline.llm.shared_lists import Search, Vectors, cluster_anchors
from touchline.operators.frames import (
    collect_at_most,
    materialize,
    materialize_with_metrics,
    union_all,
)
from touchline.operators.joins import explode_salts, hash_salt
from touchline.operators.ranking import first_per_key, top_n_per_group

# Per-task sizes in vector components: anchors held in memory, candidates sorted per batch, and candidates streamed.
BLOCK_COMPONENTS = 1 << 21
LIST_COMPONENTS = 1 << 20
SHARD_COMPONENTS = 1 << 27
# Number of blocks that share one candidate shuffle. Each adds a branch to the query plan, which must stay small.
BLOCKS_PER_SHUFFLE = 64
# Minimum vector dimension used for sizing, to account for per-row memory overhead.
_LEAST_WIDTH = 32
_HIGHEST = 2**63 - 1


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, negative score range (percent of the positive's score), and quantization scale.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are integers and reproducible across machines.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ConfigurationError(
                "The numbers of positives and of negatives, and the scale, must be positive."
            )


def _find_shard_keys(spark: SparkSession, tasks: int) -> list[int]:
    """Find keys that hash to distinct partitions out of ``tasks``, since consecutive integers would collide."""
    key_per_partition = (
        spark.range(0, 32 * tasks, numPartitions=1)
        .groupBy(hash_salt(lit(tasks), "id"))
        .agg(F.min("id"))
    )
    return sorted(key for _, key in collect_at_most(key_per_partition, tasks, "shards"))


class _VectorIndex:
    """Materialized rows and their clustered anchors, with block and shard counts derived from the data size."""

    def __init__(self, rows: DataFrame):
        dimension = greatest(size("vector"), lit(_LEAST_WIDTH))
        self._rows, metrics = materialize_with_metrics(
            rows,
            components=sum_or_zero(dimension),
            anchors=count_if("is_anchor"),
            width=F.max(dimension),
        )
        dimension = metrics["width"] or _LEAST_WIDTH
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self._blocks = 1 + metrics["anchors"] * dimension // BLOCK_COMPONENTS
        # Use at least two partitions, because a union of single-partition branches would run as one task.
        min_tasks = max(cores // min(self._blocks, BLOCKS_PER_SHUFFLE), 2)
        self._tasks = max(1 + metrics["components"] // SHARD_COMPONENTS, min_tasks)
        self._shards = constant(
            _find_shard_keys(rows.sparkSession, self._tasks), "ARRAY<BIGINT>"
        )
        self._list_rows = max(LIST_COMPONENTS // dimension, 1)
        anchors = self._rows.filter("is_anchor").withColumn(
            "block", hash_salt(lit(self._blocks), "id")
        )
        schema = anchors.withColumn("cluster", lit(None).cast("BIGINT")).schema
        self.anchors = materialize(
            anchors.groupBy("block").applyInArrow(_assign_clusters, schema)
        )

    def _tiles(self, block_anchors: DataFrame) -> DataFrame:
        """Union a block's anchors with the candidates, sorted so that the anchors come first in each shard.

        Both sides are co-partitioned, so Spark skips the shuffle after the union and reuses the candidate shuffle.
        """
        candidate_shard = get(self._shards, hash_salt(size(self._shards), "id"))
        anchors, candidates = (
            df.withColumn("shard", shard)
            .repartition(self._tasks, "shard")
            .withColumn("is_candidate", lit(is_candidate))
            for df, shard, is_candidate in (
                (block_anchors, explode(self._shards), False),
                (self._rows, candidate_shard, True),
            )
        )
        combined = anchors.unionByName(
            candidates, allowMissingColumns=True
        ).repartition(self._tasks, "shard")
        return combined.sortWithinPartitions("shard", "is_candidate", "cluster")

    def _best_of_blocks(
        self, anchors: DataFrame, blocks: Sequence[int], top_k: int, same_label: bool
    ) -> DataFrame:
        batch_size = self._list_rows

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            search = None
            for (_, is_candidate), group_batches in iter_sorted_groups(
                batches, "shard", "is_candidate"
            ):
                if not is_candidate:
                    search = Search(
                        pa.concat_batches(list(group_batches)), top_k, same_label
                    )
                elif search:
                    for candidates in rebatch(group_batches, batch_size):
                        search.visit(candidates)
                    yield search.found()

        query_type = anchors.schema["quests"].dataType.elementType.simpleString()
        schema = f"anchor_id BIGINT, quest {query_type}, id BIGINT, score BIGINT"
        tiles = (self._tiles(anchors.filter(col("block") == block)) for block in blocks)
        matches = union_all(
            map_batches(block_tiles, search_tiles, schema) for block_tiles in tiles
        )
        return top_n_per_group(
            matches, ["anchor_id", "quest"], [desc("score"), "id"], top_k, "rank"
        )

    def best(self, anchors: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return ``id``, ``score`` and ``rank`` of the ``top_k`` rows per query in materialized anchors' ``quests``."""
        *earlier_groups, last_group = batched(range(self._blocks), BLOCKS_PER_SHUFFLE)
        materialized = [
            materialize(self._best_of_blocks(anchors, blocks, top_k, same_label))
            for blocks in earlier_groups
        ]
        return union_all(
            [
                *materialized,
                self._best_of_blocks(anchors, last_group, top_k, same_label),
            ]
        )


def _assign_clusters(anchors: pa.Table) -> pa.Table:
    anchors = anchors.sort_by("id").combine_chunks()
    return anchors.append_column(
        "cluster", [cluster_anchors(Vectors(anchors.to_batches()[0]))]
    )


def _quantize_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows, quantize the vectors and deduplicate by id.

    If the squared norms of two vectors fit in 64 bits, so does their inner product.
    """
    vector = col("vector").cast("ARRAY<DOUBLE>")
    factor = float(scale)
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x * factor) + 1, 2)
    )
    valid_rows = rows.dropna(subset=["id", "label"]).filter(
        squared_norm < float(_HIGHEST)
    )
    quantized = valid_rows.withColumn(
        "vector", transform(vector, lambda x: floor(x * factor))
    )
    return first_per_key(quantized, ["id"], "label", "vector", ~col("is_anchor"))


def _build_range_queries(positives: DataFrame, rule: MiningConfig) -> DataFrame:
    """Collect one score range query per positive for each anchor, skipping ranges that contain no integer."""

    def percent_of_score(percent: int) -> Column:
        exact = col("score").cast("DECIMAL(20)") * percent / 100
        return greatest(least(exact, lit(_HIGHEST)), lit(-_HIGHEST))

    low = ceil(percent_of_score(rule.low_percent)).cast("BIGINT")
    high = floor(percent_of_score(rule.high_percent)).cast("BIGINT")
    query = record(
        low=low, high=high, positive_id=col("id"), positive_score=col("score")
    )
    queries = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(collect_list(query).alias("quests"))
    )
    return queries.withColumnRenamed("anchor_id", "id")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products with the anchor. Positives are the top-scoring other rows with the anchor's label. Each
    positive's negatives are the top-scoring rows with a different label within the score range set by ``rule``. Ties
    go to the lower id. Anchors and positives without matches are omitted, and empty input gives empty output.

    Labels may be of any type. A row is dropped if its id, label or vector is null, if a component is null or not
    finite, or if its scores could overflow 64 bits. Shorter or empty vectors are treated as zero-padded. Rows are
    deduplicated by id, keeping the lowest label and vector. Only ``is_anchor`` reads other columns.
    """
    selected = rows.select(
        col(id_col).cast("BIGINT").alias("id"),
        col(label_col).cast("STRING").alias("label"),
        col(vector_col).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    index = _VectorIndex(_quantize_vectors(selected, rule.scale))
    unbounded_range = array(record(low=lit(-_HIGHEST), high=lit(_HIGHEST)))
    positives = index.best(
        index.anchors.withColumn("quests", unbounded_range),
        rule.positives,
        same_label=True,
    )
    anchors_with_ranges = materialize(
        index.anchors.join(_build_range_queries(positives, rule), "id")
    )
    negatives = index.best(anchors_with_ranges, rule.negatives, same_label=False)
    return negatives.selectExpr(
        "anchor_id",
        "quest.positive_id",
        "rank",
        "id AS negative_id",
        "quest.positive_score",
        "score AS negative_score",
    )
