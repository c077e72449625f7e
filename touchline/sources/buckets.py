"""Tables hash-bucketed by an id column, so joins on that column avoid a shuffle.

Each bucket is read by one task, so hot keys (those with more rows than an average bucket) are stored separately in
regular splittable files. Spark only supports bucketing through its catalog, so the directory is registered under a
temporary table name while a read or write is planned.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, xxhash64
from pyspark.sql.types import StructType

from touchline.functions.expressions import constant
from touchline.operators.frames import collect_at_most, materialize_with_metrics
from touchline.operators.joins import Bucketed
from touchline.sources.filesystem import FileSystem

# Hive-style partition names let other readers discover both subdirectories.
_EVEN, _HOT = "keys=even", "keys=hot"
# Keys with fewer rows than this fit easily in one task, regardless of their share of the table.
MIN_HOT_KEY_ROWS = 1000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are kept."""
    name = f"touchline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketSpec(NamedTuple):
    """A layout of ``count`` sorted buckets, hashed on the integer column ``key``."""

    key: str
    count: int

    def write(self, df: DataFrame, path: str, file_format: str) -> None:
        """Write ``df`` in this layout. The key is cast to BIGINT because a number's hash depends on its type."""
        df, metrics = materialize_with_metrics(
            df.withColumn(self.key, col(self.key).cast("BIGINT")), rows=F.count("*")
        )
        hot_keys = (
            df.groupBy(self.key)
            .count()
            .filter(col("count") > max(metrics["rows"] / self.count, MIN_HOT_KEY_ROWS))
        )
        hot_hashes = [
            row[0]
            for row in collect_at_most(
                hot_keys.select(xxhash64(self.key)), self.count, "hot keys"
            )
        ]
        is_hot = array_contains(
            constant(hot_hashes, "ARRAY<BIGINT>"), xxhash64(self.key)
        )
        with _temp_table_name(df.sparkSession) as table:
            writer = (
                df.filter(~is_hot)
                .repartition(self.count, self.key)
                .write.bucketBy(self.count, self.key)
            )
            writer.sortBy(self.key).saveAsTable(
                table, file_format, path=self._location(df.sparkSession, path)
            )
        if hot_hashes:
            df.filter(is_hot).write.save(f"{path}/{_HOT}", file_format)

    def read(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        schema: StructType | str | None,
    ) -> Bucketed:
        """Read a table written by ``write``, inferring the schema if none is given."""
        location = self._location(spark, path)
        hot_path = f"{path}/{_HOT}"
        table_schema = (
            spark.read.load(location, file_format, schema)
            .withColumn(self.key, lit(None).cast("BIGINT"))
            .schema
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({table_schema.toDDL()}) USING {file_format} LOCATION '{escaped_location}'"
                f" CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
            )
            bucketed_df = spark.table(table)
        has_hot_keys = FileSystem(spark, path).exists(hot_path)
        return Bucketed(
            self.key,
            bucketed_df,
            (
                spark.read.load(hot_path, file_format, table_schema)
                if has_hot_keys
                else None
            ),
        )

    @staticmethod
    def _location(spark: SparkSession, path: str) -> str:
        """Return the fully qualified bucket path, since the catalog resolves relative paths against its warehouse."""
        return FileSystem(spark, path).qualified(f"{path}/{_EVEN}")
