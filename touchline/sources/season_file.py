"""Readers for season CSV files: the raw export of a new season and the flat file of a prior season.

Both are read in parallel splits regardless of file size; see ``csv_records``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, lit

from touchline.functions.expressions import named
from touchline.operators.frames import prevent_filter_pushdown
from touchline.schemas import PRIOR_SEASON_SCHEMA, SEASON_FILE_HEADER, Columns, to_ddl
from touchline.sources.csv_records import read_records
from touchline.sources.text_files import RAW_CSV_OPTIONS, CSV_DIALECT, read_external_csv

_REQUIRED_HEADERS = ("Player", "Squad", "Comp")


def _parse_cells(records: DataFrame, schema: Columns, options: dict) -> DataFrame:
    """Parse each CSV record into a ``cells`` struct.

    Filter pushdown is blocked because pushed-down filters would parse headers and fragments of multiline records.
    """
    cells = from_csv(
        "value", to_ddl(schema), {name: str(value) for name, value in options.items()}
    )
    return prevent_filter_pushdown(
        records.select("line_no", cells.alias("cells")), "cells"
    )


def read_season_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a season file into the ``season_export`` columns as strings, with ``line_no`` as the record number.

    Unknown and duplicate columns are ignored, and missing statistics are null. Files in a directory are ordered by
    name. An unclosed quote raises ``MalformedFileError`` with its line number.
    """
    headers = read_external_csv(
        spark, path, _REQUIRED_HEADERS, line_breaks=False
    ).columns
    positional_schema = {str(position): "STRING" for position in range(len(headers))}
    columns = {
        name: (
            col("cells")[str(headers.index(header))]
            if header in headers
            else lit(None).cast("STRING")
        )
        for header, name in SEASON_FILE_HEADER.items()
    }
    return _parse_cells(
        read_records(spark, path), positional_schema, CSV_DIALECT
    ).select("line_no", *named(columns))


def read_prior_season(spark: SparkSession, path: str) -> DataFrame:
    """Read a prior season's flat file into typed columns, in export order. A malformed value fails the read."""
    return _parse_cells(
        read_records(spark, path), PRIOR_SEASON_SCHEMA, RAW_CSV_OPTIONS
    ).select("cells.*")
