"""Jobs for store setup, migration and maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import ConfigurationError
from touchline.operators.frames import create_local_df
from touchline.plans.season import Season
from touchline.reporting import report
from touchline.schemas import MANUAL_TABLES, TABLES, to_ddl
from touchline.sources.buckets import BucketSpec
from touchline.sources.migration import copy_tables
from touchline.sources.store import SPLIT_BYTES, Store
from touchline.sources.text_files import read_spreadsheet
from touchline.standard_scorecards import standard_terms

__all__ = [
    "bucket_season",
    "copy_store_tables",
    "import_table",
    "install_scorecards",
    "superseded_versions",
]

COPIED_TABLES = (
    "dim_team",
    "dim_player",
    "team_points",
    "club_coefficients",
    "fact_stats",
)
BUCKETED_TABLES = ("dim_player", "fact_stats")
# Largest power of two that does not exceed the default spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 1 << 16


def bucket_season(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the player and fact tables by ``player_id`` so that later jobs can join them without a shuffle.

    Jobs that overwrite either table preserve its bucketing. The default bucket count is the smallest power of two
    that gives at least one bucket per core and keeps the average fact bucket within one file split, capped at
    ``MAX_BUCKETS``. Returns the facts joined to their players, read from the new files.
    """
    if buckets is not None and buckets < 1:
        raise ConfigurationError("At least one bucket is needed.")
    source = Store(spark, data_dir)
    tables = {name: source.read_as_stored(name) for name in BUCKETED_TABLES}
    target = source.output(out_dir)
    min_buckets = max(
        spark.sparkContext.defaultParallelism,
        source.size("fact_stats") // SPLIT_BYTES + 1,
    )
    bucket_spec = BucketSpec(
        "player_id", buckets or min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)
    )
    target.replace_together(tables, bucket_spec)
    report("Players and facts stored", {"buckets": bucket_spec.count})
    joined = Season(target, {"dim_team": source.read("dim_team")}).metrics
    return joined.select("stat_id", "player_id", "player_name", "team_name", "minutes")


def copy_store_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = COPIED_TABLES,
    source_format: str = "parquet",
    target_format: str = "orc",
) -> DataFrame:
    """Copy tables to a store in another directory and format, then count the target rows. Skips missing tables."""
    source = Store(spark, data_dir, source_format)
    target = Store.for_output(spark, out_dir, target_format)
    return copy_tables(source, target, tables)


def install_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the store with the standard scorecards unless it already has a ``scorecards`` table."""
    store = Store(spark, data_dir)
    if not store.has("scorecards"):
        terms = [(term_id, *term) for term_id, term in enumerate(standard_terms(), 1)]
        store.replace(
            "scorecards", create_local_df(spark, terms, to_ddl(TABLES["scorecards"]))
        )
    return store.read("scorecards")


def import_table(
    spark: SparkSession, data_dir: str, *, table: str, csv_file: str
) -> DataFrame:
    """Overwrite a manually maintained table, such as ``team_points`` or ``name_rules``, from a CSV file."""
    if table not in MANUAL_TABLES:
        raise ConfigurationError(f"{table} is not one of {', '.join(MANUAL_TABLES)}.")
    return Store(spark, data_dir).replace(
        table, read_spreadsheet(spark, csv_file, TABLES[table])
    )


def superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List superseded table and export directories, which are safe to delete once no running job reads them."""
    return create_local_df(
        spark, Store(spark, data_dir).superseded(), "name STRING, path STRING"
    )
