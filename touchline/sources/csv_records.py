"""Split CSV files into records in parallel, with support for multiline quoted values.

Spark's CSV reader either breaks multiline values apart, or reads each file in one task and lets an unclosed quote
consume the rest of it. This module reads files as lines, in input splits. Each line is a transition of the quote state
(inside or outside a quote). Transitions compose, so the state at every line can be computed with a prefix scan:

1. Scan each split's lines for both possible initial states.
2. Use one summary per split to resolve the next split's initial state and record offset.
3. Shuffle and reassemble only the lines that belong to multiline records.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    rtrim,
    sort_array,
    struct,
    when,
)

from touchline.errors import MalformedFileError
from touchline.functions.expressions import record
from touchline.operators.frames import collect_at_most, create_local_df, materialize

# Allows 128 TiB per read with 128 MiB splits.
MAX_SPLITS = 1 << 20

_SPLIT_KEY = ["file", "split"]
_QUOTED_PATTERN = '(?:[^"]++|"")*+'
# A quoted value ends at its closing quote. Single-line values may have trailing text, as in "Kid" Ten.
_FIELD_PATTERN = f'(?>"{_QUOTED_PATTERN}"[^,"]*+|(?!")[^,]*+)'
_ENDS_OUTSIDE = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"
_ENDS_INSIDE = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_PATTERN}\z'


def _steps(lines: DataFrame) -> DataFrame:
    """Add quote state transition flags to each line.

    ``whole`` and ``opens`` apply if the line starts a record; ``closes`` and ``stays`` if it starts inside a quote.
    """
    patterns = {
        "whole": (_ENDS_OUTSIDE, True),
        "opens": (_ENDS_INSIDE, False),
        "closes": (rf'{_QUOTED_PATTERN}"(?:\r?\z|,{_ENDS_OUTSIDE})', False),
        "stays": (rf'{_QUOTED_PATTERN}(?:\z|",{_ENDS_INSIDE})', True),
    }
    value = col("value")
    return lines.withColumns(
        {
            name: when(value.contains('"'), value.rlike(rf"\A{pattern}")).otherwise(
                unquoted_default
            )
            for name, (pattern, unquoted_default) in patterns.items()
        }
    )


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Compute two parse states (``readings``) per line, for a split that starts outside or inside a quote.

    A line that neither closes nor continues the open quote starts a new record, leaving the previous one unterminated.
    Each line sets, preserves or toggles the state, so the state is the last value set with any later toggles applied.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("place")
    preceding_window, running_window = (
        split_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    opens = col("opens")
    can_continue = col("closes") | col("stays")
    state_if_inside = when(can_continue, col("stays")).otherwise(opens)
    parity_df = _steps(lines).withColumn(
        "swapped", count_if(opens & ~state_if_inside).over(preceding_window) % 2 == 1
    )
    last_set = F.last(
        when(opens == state_if_inside, opens != col("swapped")), ignorenulls=True
    ).over(preceding_window)

    def build_parse_state(starts_in_quote: bool) -> Column:
        is_continuation = (
            coalesce("last_set", lit(starts_in_quote)) != col("swapped")
        ) & can_continue
        starts_record = ~is_continuation & (btrim("value", lit(" \r")) != "")
        return record(
            is_blank=~is_continuation & ~starts_record,
            starts=starts_record,
            ends=when(is_continuation, col("closes")).otherwise(
                starts_record & col("whole")
            ),
            leaves_open=when(is_continuation, col("stays")).otherwise(opens),
            records=count_if(starts_record).over(running_window),
        )

    columns = row_number().over(split_window).alias("line"), array(
        build_parse_state(False), build_parse_state(True)
    ).alias("readings")
    return parity_df.withColumn("last_set", last_set).select(
        *_SPLIT_KEY, "value", *columns
    )


def _collect_split_summaries(scanned_df: DataFrame) -> list[Row]:
    is_header = (col("split") == 0) & (col("line") == 1)
    summary_df = scanned_df.groupBy(*_SPLIT_KEY).agg(
        F.max("line").alias("lines"),
        max_by("readings", "line").alias("last"),
        array(*(count_if(col("readings")[state]["ends"]) for state in (0, 1))).alias(
            "finished"
        ),
        bool_or(is_header & col("value").rlike(r"\r.")).alias(
            "ends_lines_with_returns"
        ),
    )
    return sorted(collect_at_most(summary_df, MAX_SPLITS, "splits"))


def _resolve_split_starts(summaries: list[Row]) -> Iterator[tuple]:
    """Yield each split's key, initial quote state, offsets and net count of unterminated records.

    Line and record offsets are relative to the file. The row offset counts the data rows in preceding files.
    """
    row_offset = 0
    for file, splits in groupby(summaries, lambda split: split.file):
        state = line_offset = record_offset = 0
        for split in splits:
            last = split.last[state]
            yield file, split.split, state, line_offset, record_offset, row_offset, last.records - split.finished[
                state
            ]
            state = int(last.leaves_open)
            line_offset = line_offset + split.lines
            record_offset = record_offset + last.records
        row_offset += max(record_offset - 1, 0)


def _unclosed_quote_error(lines: DataFrame) -> MalformedFileError:
    records = lines.groupBy("file", "record").agg(
        F.min("line").alias("line"), bool_or("ends").alias("ends")
    )
    count, first = (
        records.filter("NOT ends")
        .agg(F.count("*"), F.min(struct("file", "line")))
        .first()
    )
    return MalformedFileError(
        f"A quote is never closed on {count} line(s), first on line {first.line} of {first.file}"
    )


def read_records(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Return the raw text (``value``) and 1-based index (``line_no``) of each record, excluding file headers.

    Files in a directory are ordered by name, and blank lines between records are skipped. An unclosed quote raises
    ``MalformedFileError`` with its line number.
    """
    metadata_columns = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    )
    lines = spark.read.text(path, lineSep=line_sep).selectExpr(
        *metadata_columns, "value"
    )
    scanned_df = materialize(
        _scan_quote_states(lines.withColumn("place", monotonically_increasing_id()))
    )
    summaries = _collect_split_summaries(scanned_df)
    if any(split.ends_lines_with_returns for split in summaries):
        return read_records(spark, path, "\r")

    split_starts = list(_resolve_split_starts(summaries))
    schema = "file STRING, split BIGINT, reading INT, lines BIGINT, earlier BIGINT, rows BIGINT, loose_ends BIGINT"
    lines = (
        scanned_df.join(
            broadcast(create_local_df(spark, split_starts, schema)), _SPLIT_KEY
        )
        .select("*", inline(array(get("readings", "reading"))))
        .filter("NOT is_blank")
        .selectExpr(
            "file",
            "value",
            "starts",
            "ends",
            "rows",
            "lines + line AS line",
            "earlier + records AS record",
        )
    )
    if sum(unterminated_count for *_, unterminated_count in split_starts):
        raise _unclosed_quote_error(lines)

    lines = lines.filter("record > 1").withColumn("line_no", expr("rows + record - 1"))
    parts = sort_array(collect_list(struct("line", "value")))["value"]
    multiline_df = (
        lines.filter("NOT (starts AND ends)")
        .groupBy("line_no")
        .agg(array_join(parts, line_sep).alias("value"))
    )
    records = (
        lines.filter("starts AND ends").select("line_no", "value").union(multiline_df)
    )
    return records.withColumn("value", rtrim("value", lit("\r")))
