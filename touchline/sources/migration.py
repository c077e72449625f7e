"""Table migration between stores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from touchline.errors import ConfigurationError
from touchline.operators.frames import create_local_df
from touchline.reporting import ObservedMetrics, log
from touchline.session import run_concurrently
from touchline.sources.store import Store

_REPORT_SCHEMA = "table_name STRING, status STRING, source_rows BIGINT, target_rows BIGINT, column_count INT"


def _copy_table(source: Store, target: Store, name: str) -> tuple:
    if not source.has(name):
        return name, "absent", None, None, None
    metrics = ObservedMetrics(source.read_as_stored(name), rows=count("*"))
    target.replace(name, metrics.rows)
    target_df = target.read_as_stored(name)
    source_count = metrics.figures["rows"]
    target_count = target_df.count()
    if source_count != target_count:
        log.error(
            "%s has %d rows in %s but %d in %s",
            name,
            source_count,
            source.root,
            target_count,
            target.root,
        )
    return name, "copied", source_count, target_count, len(target_df.columns)


def copy_tables(source: Store, target: Store, table_names: Sequence[str]) -> DataFrame:
    """Copy tables to ``target``, replacing existing ones, and return a report of source and target row counts.

    Dimensions are committed before facts, so readers of the target never see a fact before the player it references.
    """
    if not source.exists():
        raise ConfigurationError(f"There is no store at {source.root}.")
    if target.is_same_as(source):
        raise ConfigurationError(
            f"The copy of {source.root} needs a folder of its own."
        )
    target.create()
    fact_tables = {name for name in table_names if name.startswith("fact_")}
    results = []
    for batch in (set(table_names) - fact_tables, fact_tables):
        results += run_concurrently(
            source.spark,
            *(partial(_copy_table, source, target, name) for name in sorted(batch)),
        )
    return create_local_df(source.spark, results, _REPORT_SCHEMA)
