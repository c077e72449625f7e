"""Upsert batches of changed rows into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.operators.frames import union_all
from touchline.operators.ranking import last_per_key


def apply_upserts(
    target_df: DataFrame, batches: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``batches`` into ``target_df`` in order, matching on ``key_cols`` with null-safe equality.

    The batches are merged first, so the target is joined only once regardless of the number of batches.
    """
    updates_df = batches[0]
    if len(batches) > 1:
        combined_df = union_all(
            batch.withColumn("_batch", lit(batch_index))
            for batch_index, batch in enumerate(batches)
        )
        updates_df = last_per_key(combined_df, key_cols, "_batch").drop("_batch")
    unchanged_df = target_df.join(
        updates_df,
        [target_df[column].eqNullSafe(updates_df[column]) for column in key_cols],
        "left_anti",
    )
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)
