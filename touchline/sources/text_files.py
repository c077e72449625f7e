"""Readers and writers for CSV and JSON files exchanged with users and external tools.

Each task writes its own part file. Reading the parts in name order preserves a sorted DataFrame's order.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from touchline.errors import ConfigurationError, MissingColumnError
from touchline.reporting import ObservedMetrics
from touchline.schemas import CARD_SCHEMA, Columns, to_ddl
from touchline.sources.store import Store

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Capped because each file's card array is built in a single task.
MAX_CARDS_PER_FILE = 100_000

# Quotes are escaped by doubling, as spreadsheets expect, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Options for reading exports. A sentinel nullValue distinguishes an empty field (null) from a quoted empty string.
RAW_CSV_OPTIONS = {**CSV_DIALECT, "nullValue": "\0", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write CSV with a header. Spreadsheets need the byte-order mark to decode non-ASCII characters as UTF-8."""
    if byte_order_mark:
        first_column = df.columns[0]
        df = df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    df.write.csv(path, lineSep="\n", **CSV_DIALECT)


def export_csv(
    store: Store, name: str, df: DataFrame, byte_order_mark: bool = False
) -> int:
    """Overwrite the CSV export ``name`` in the store, then report and return its row count."""
    metrics = ObservedMetrics(df, rows=count("*"))
    with store.new_version(name) as path:
        write_csv(metrics.rows, path, byte_order_mark)
    return metrics.report(f"Wrote {path}")["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, including multiline values. Each part file is read by a single task."""
    return spark.read.csv(path, schema, multiLine=True, lineSep="\n", **RAW_CSV_OPTIONS)


def _restore_headers(columns: list[str]) -> list[str]:
    """Restore the name of the first occurrence of each duplicate header, which Spark suffixes with its position."""
    names = [column.removeprefix(BYTE_ORDER_MARK) for column in columns]
    base_names = [
        name.removesuffix(str(position)) for position, name in enumerate(names)
    ]
    for base_name in {
        base_name for base_name in base_names if base_names.count(base_name) > 1
    } - set(names):
        names[base_names.index(base_name)] = base_name
    return names


def read_external_csv(
    spark: SparkSession,
    path: str,
    required_headers: Iterable[str],
    line_breaks: bool = True,
) -> DataFrame:
    """Read an external CSV file as strings using its own headers, and fail if a required header is missing."""
    df = spark.read.csv(path, multiLine=line_breaks, **CSV_DIALECT)
    df = df.toDF(*_restore_headers(df.columns))
    missing = [header for header in required_headers if header not in df.columns]
    if missing:
        raise MissingColumnError(f"{path} has no column {', '.join(missing)}")
    return df


def read_spreadsheet(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a user-saved CSV file, selecting and casting the ``schema`` columns by header. Other columns are ignored."""
    return read_external_csv(spark, path, schema).select(
        *(col(name).cast(sql_type) for name, sql_type in schema.items())
    )


def write_cards(cards: DataFrame, path: str) -> None:
    """Write cards as JSON Lines, keeping null fields and leaving non-ASCII characters unescaped."""
    cards.write.json(path, encoding="UTF-8", ignoreNullFields=False)


def write_card_arrays(cards: DataFrame, path: str, cards_per_file: int) -> None:
    """Write one JSON array of consecutively ranked cards per file, so a browser can load each file directly."""
    if not 1 <= cards_per_file <= MAX_CARDS_PER_FILE:
        raise ConfigurationError(
            f"A file holds between 1 and {MAX_CARDS_PER_FILE} cards."
        )
    batches = cards.groupBy(ceil(col("rank") / cards_per_file).alias("file_no"))
    arrays_df = batches.agg(
        sort_array(collect_list(struct(*CARD_SCHEMA))).alias("cards")
    ).orderBy("file_no")
    json_df = arrays_df.select(to_json("cards", {"ignoreNullFields": "false"}))
    json_df.write.option("maxRecordsPerFile", 1).text(path)


def read_cards(spark: SparkSession, path: str, as_array: bool = False) -> DataFrame:
    """Read cards from JSON Lines or, with ``as_array``, from files that each contain one JSON array."""
    return spark.read.json(
        path, to_ddl(CARD_SCHEMA), multiLine=as_array, mode="FAILFAST"
    )
