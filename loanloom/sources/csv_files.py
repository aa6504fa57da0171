"""Parallel reader for CSV extracts of any size that preserves each record's position.

``spark.read.csv`` does not expose row numbers, and supports line breaks in quoted fields only by
reading a whole file in one task. This module reads the file as splittable text instead. Per-split
counts then determine how many records precede a split and whether it starts in a quoted field.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from loanloom.errors import InputError
from loanloom.functions import csv_text
from loanloom.operators.columns import require_columns
from loanloom.schemas import EXTRACTS, Extract, LoanBook
from loanloom.session import run_concurrently
from loanloom.sources import storage
from loanloom.sources.records import parse_records
from loanloom.sources.tables import create_small_df

# Broadcast the per-split metadata for up to this many splits, about 128 TB of text.
_MAX_BROADCAST_SPLITS = 1_000_000

# A quoted field spanning more lines than this indicates stray quotes and would overload one task.
MAX_FIELD_LINES = 1_000_000

_SPLIT_KEYS = ["file", "block"]
_RECORD_EXPR = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
_RUNNING_COUNT_COLUMNS = ("blank_seen", "odd_seen", "filled_after_odd")


def read_extract(
    spark: SparkSession, path: str, extract: Extract, with_optional: bool = False
) -> DataFrame:
    """Read a CSV file's required columns by header name and add a 1-based ``row_ord``.

    ``path`` may also be a folder of part files with the same header, numbered in file name order.
    A missing file or column fails immediately; a malformed record fails when it is evaluated.
    ``with_optional`` also reads any of the extract's ``times`` and ``notes`` columns in the file.
    """
    if not storage.exists(spark, path):
        raise InputError(f"{path} does not exist")
    lines = _read_lines(spark, path)
    splits = _collect_split_stats(lines)
    if any(split.has_open_quote for split in splits):
        lines = _merge_multiline_records(lines, splits, path)
        splits = _collect_split_stats(lines)
    header_splits = _find_header_splits(splits)
    header = _read_header(lines, header_splits, path)
    require_columns(header, extract.columns, path)

    records = _add_row_numbers(lines, splits, header_splits)
    columns = extract.columns + (extract.notes + extract.times if with_optional else ())
    positions = {name: str(header.index(name)) for name in columns if name in header}
    parsed = parse_records(records, [extract], positions, str(len(header)))
    location = format_string("%s, record %d: ", lit(path), "row_ord")
    message = concat(location, "problem", lit(" in "), "record")
    row_ord_or_error = when(isnull("problem"), col("row_ord")).otherwise(
        raise_error(message)
    )
    return parsed.select(row_ord_or_error.alias("row_ord"), *positions)


def read_book(
    spark: SparkSession,
    folder: str,
    key_type: str = "bigint",
    with_optional: bool = False,
) -> LoanBook:
    """Read and validate the five extracts in a folder, parsing each once into a scratch table."""
    extracts = [extract.keyed_by(key_type) for extract in EXTRACTS]
    file_names = [extract.file_name for extract in extracts]
    missing = [
        name for name in file_names if not storage.exists(spark, f"{folder}/{name}")
    ]
    if missing:
        raise InputError(f"{folder} lacks the required files: {', '.join(missing)}")

    def read(extract: Extract) -> DataFrame:
        df = read_extract(
            spark, f"{folder}/{extract.file_name}", extract, with_optional
        )
        return storage.materialize(df, extract.table)

    return LoanBook(*run_concurrently(spark, read, extracts))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its input split and a ``line_id`` that increases within the split.

    Split boundaries depend on the executors available at read time, so the lines are materialized
    to give all later passes the same splits. ``record_id`` counts non-blank lines only.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
        r"value NOT IN ('', '\r') AS is_filled",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd_quotes""",
        f"{csv_text.has_unclosed_quote('value')} AS opens_quote",
    )
    schema = ", ".join(
        [
            *map(" ".join, lines.dtypes),
            *(f"{name} bigint" for name in _RUNNING_COUNT_COLUMNS),
        ]
    )
    lines = storage.materialize(
        lines.mapInArrow(_add_running_line_counts, schema), "lines"
    )
    return lines.withColumn("record_id", expr("line_id - blank_seen"))


def _add_running_line_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add per-partition running counts in one pass, avoiding the shuffle a window would need.

    Each count covers the preceding lines in the partition: ``blank_seen`` counts blank lines,
    ``odd_seen`` lines with an odd number of quotes, and ``filled_after_odd`` non-blank lines whose
    own ``odd_seen`` is odd.
    """
    totals = dict.fromkeys(_RUNNING_COUNT_COLUMNS, 0)

    def count_preceding(name: str, flags: np.ndarray) -> np.ndarray:
        counts = totals[name] + np.cumsum(flags, dtype=np.int64) - flags
        totals[name] += int(flags.sum())
        return counts

    for batch in batches:
        is_filled = batch["is_filled"].to_numpy(zero_copy_only=False)
        blank_seen = count_preceding("blank_seen", ~is_filled)
        odd_seen = count_preceding("odd_seen", batch["odd_quotes"].to_numpy())
        filled_after_odd = count_preceding(
            "filled_after_odd", is_filled & (odd_seen % 2 == 1)
        )
        columns = [*batch.columns, blank_seen, odd_seen, filled_after_odd]
        yield pa.record_batch(columns, [*batch.schema.names, *_RUNNING_COUNT_COLUMNS])


def _collect_split_stats(lines: DataFrame) -> list[Row]:
    """Collect statistics in file order. The driver receives only one row per input split."""
    split_stats = lines.groupBy(*_SPLIT_KEYS).agg(
        expr("count_if(is_filled) AS filled"),
        expr("min(IF(is_filled, line_id, NULL)) AS first_id"),
        expr("min(IF(is_filled, record_id, NULL)) AS first_record"),
        expr("min(odd_seen) AS odd_seen"),
        expr("sum(odd_quotes) AS odd_lines"),
        expr("max(opens_quote) AS has_open_quote"),
    )
    return sorted(split_stats.collect(), key=lambda split: (split.file, split.block))


def _join_split_metadata(
    lines: DataFrame, metadata: list[tuple], schema: str
) -> DataFrame:
    metadata_df = create_small_df(
        lines.sparkSession, metadata, f"file string, block bigint, {schema}"
    )
    return lines.join(
        (
            broadcast(metadata_df)
            if len(metadata) <= _MAX_BROADCAST_SPLITS
            else metadata_df
        ),
        _SPLIT_KEYS,
    )


def _merge_multiline_records(
    lines: DataFrame, splits: list[Row], path: str
) -> DataFrame:
    """Merge the lines of each record that has line breaks in a quoted field.

    Lines with an odd number of quotes alternately open and close multiline records. That holds
    only for well-formed quoting, so every line is validated and a stray quote fails the read. Only
    the lines of multiline records are shuffled and materialized again.
    """
    offsets, odd_lines, quoted_lines = [], 0, 0
    for split in splits:
        offsets.append((split.file, split.block, odd_lines - split.odd_seen))
        odd_lines += split.odd_lines
        quoted_lines = (
            quoted_lines + split.filled if odd_lines % 2 and not split.odd_lines else 0
        )
        if quoted_lines > MAX_FIELD_LINES:
            raise InputError(
                f"{path} has a quote that stays open for {quoted_lines} lines or more"
            )
    if odd_lines % 2:
        raise InputError(f"{path} has a quote that is never closed")
    lines_with_counts = _join_split_metadata(
        lines, offsets, "odd_unseen bigint"
    ).withColumns(
        {
            "odd_before": expr("odd_unseen + odd_seen"),
            "record_id": expr(
                "IF(odd_unseen % 2 = 0, record_id - filled_after_odd, filled_after_odd)"
            ),
        }
    )

    requoted_line = """IF(odd_before % 2 = 1, concat('"', line), line)"""
    has_valid_quotes = expr(
        f"{csv_text.has_unclosed_quote(requoted_line)} = ((odd_before + odd_quotes) % 2 = 1)"
    )
    is_single_line = expr("odd_before % 2 = 0 AND odd_quotes = 0")
    is_single_line_or_error = when(has_valid_quotes, is_single_line).otherwise(
        raise_error(concat(lit(f"{path} has a stray quote in or before: "), "line"))
    )
    position_cols = (*_SPLIT_KEYS, "line_id", "record_id", "odd_seen")
    sorted_lines = sort_array(collect_list(struct(*position_cols, "line")))
    multiline_records = (
        lines_with_counts.where(~is_single_line_or_error)
        .groupBy(expr("odd_before DIV 2"))
        .agg(sorted_lines.alias("pieces"))
        .selectExpr(
            *(f"pieces[0].{name} AS {name}" for name in position_cols),
            r"array_join(pieces.line, '\n') AS line",
            "true AS is_filled",
            "0 AS odd_quotes",
            "false AS opens_quote",
        )
    )
    single_line_records = lines_with_counts.where(is_single_line).select(
        multiline_records.columns
    )
    return single_line_records.union(storage.materialize(multiline_records, "records"))


def _find_header_splits(splits: list[Row]) -> set[Row]:
    """Return each file's first non-blank split, which contains the header."""
    return set(
        {split.file: split for split in reversed(splits) if split.filled}.values()
    )


def _read_header(lines: DataFrame, header_splits: set[Row], path: str) -> list[str]:
    header_positions = [
        (split.file, split.block, split.first_id) for split in header_splits
    ]
    max_header_id = max((split.first_id for split in header_splits), default=-1)
    headers = (
        _join_split_metadata(
            lines.where(col("line_id") <= max_header_id),
            header_positions,
            "first_id bigint",
        )
        .where("line_id = first_id")
        .selectExpr(_RECORD_EXPR)
        .selectExpr(csv_text.column_names("record"))
    )
    header, *other_headers = [names for (names,) in headers.distinct().take(2)] or [[]]
    if other_headers:
        raise InputError(f"The files in {path} have different headers")
    return header


def _add_row_numbers(
    lines: DataFrame, splits: list[Row], header_splits: set[Row]
) -> DataFrame:
    """Number the data records. Ids are contiguous within a split, so no shuffle is needed."""
    splits = [split for split in splits if split.filled]
    offsets, preceding_records = [], 0
    for split in splits:
        preceding_records -= split in header_splits
        shift = preceding_records - split.first_record + 1
        offsets.append(
            (split.file, split.block, split.first_id, split in header_splits, shift)
        )
        preceding_records += split.filled
    lines = _join_split_metadata(
        lines, offsets, "first_id bigint, has_header boolean, shift bigint"
    )
    records = lines.where("is_filled AND NOT (has_header AND line_id = first_id)")
    return records.selectExpr("record_id + shift AS row_ord", _RECORD_EXPR)
