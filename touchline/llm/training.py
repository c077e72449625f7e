"""Shared classifier training utilities: holdout folds, bounded sampling and an optimizer."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from touchline.llm.batches import sanitize_text
from touchline.operators.frames import materialize, union_all

Parameters = dict[str, np.ndarray]


def in_fold(doc_id: Column | str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id's decimal string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(concat(lit(""), doc_id)) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class SampleLimit:
    """Per-label limits on the training sample, which also cap how much data is collected in one process."""

    documents: int = 3000
    text_bytes: int = 12 << 20


def sample_rows(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample distinct, non-blank, untruncated texts with their 0/1 labels, by id hash so reruns are deterministic."""
    candidates = labels.select(
        id_col,
        col(label_col).cast("INT").alias("label"),
        xxhash64(id_col).alias("draw"),
    )
    candidates = candidates.join(docs.select(id_col), id_col, "left_semi").distinct()
    sampled_ids = union_all(
        candidates.filter(col("label") == label)
        .orderBy("draw")
        .limit(sample_limit.documents)
        for label in (0, 1)
    )
    sample_df = docs.select(id_col, sanitize_text(text_col).alias("text")).join(
        broadcast(materialize(sampled_ids)), id_col
    )
    sample_df = (
        sample_df.filter(col("text").rlike(r"\S"))
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    sample_df = materialize(
        sample_df.withColumn("draw", xxhash64("draw", "label", "text"))
    )
    sizes = sample_df.select(
        "label", "draw", octet_length("text").alias("size")
    ).filter(col("size") <= sample_limit.text_bytes)
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    sizes = (
        sizes.orderBy("draw")
        .limit(2 * sample_limit.documents)
        .withColumn("so_far", cumulative_bytes)
    )
    within_limit = sizes.filter(col("so_far") <= sample_limit.text_bytes).select("draw")
    return sample_df.join(broadcast(within_limit), "draw")


def _to_training_arrays(sample: pa.Table) -> tuple[pa.Array, np.ndarray]:
    sample = sample.sort_by("draw")
    return sample["text"].combine_chunks(), np.asarray(sample["label"])


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and labels from ``sample_rows`` to the driver, ordered by the ``draw`` hash."""
    return _to_training_arrays(
        sample_rows(docs, labels, label_col, sample_limit, id_col, text_col).toArrow()
    )


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Parameters]
) -> Parameters:
    """Run ``fit`` on an executor with the texts and labels from ``sample_rows``, and return the fitted arrays.

    Training uses many times the sample's size in memory, which the driver process would retain for the rest of the job.
    """

    def fit_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            np.savez(
                buffer := BytesIO(),
                **fit(*_to_training_arrays(pa.Table.from_batches(batches))),
            )
            yield pa.record_batch({"arrays": [buffer.getvalue()]})

    rows = (
        sample.repartition(1).mapInArrow(fit_and_serialize, "arrays BINARY").collect()
    )
    return (
        dict(np.load(BytesIO(rows[0].arrays)))
        if rows
        else fit(pa.array([], pa.string()), np.empty(0, np.int32))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters = parameters
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, values in self._parameters.items():
            self._means[name] += 0.1 * (gradients[name] - self._means[name])
            self._squares[name] += 0.01 * (gradients[name] ** 2 - self._squares[name])
            values -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-7)
            )
