"""Parse CSV records into the typed columns of the extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanloom.functions import csv_text, values
from loanloom.schemas import Extract

_PARSE_ISSUE_SCHEMA = "struct<column_name: string, raw_value: string, reason: string>"


def required_columns(extracts: Sequence[Extract]) -> list[str]:
    return list(dict.fromkeys(name for extract in extracts for name in extract.columns))


def parse_records(
    records: DataFrame,
    extracts: Sequence[Extract],
    positions: Mapping[str, str],
    width: str,
) -> DataFrame:
    """Parse the string column ``record`` into typed columns of ``extracts``.

    ``positions`` maps each column name to a SQL expression for its 0-based field index, or -1 if
    absent; ``width`` is a SQL expression for the number of header fields. Missing and unparseable
    fields become null. Also adds ``unreadable``, an array of ``(column_name, raw_value, reason)``,
    and ``problem``, the record's first validation error or null.
    """
    parsers = {}
    for extract in extracts:
        parsers |= {name: (values.as_key, "bad_key") for name in extract.keys}
        parsers |= {name: (values.as_number, "bad_number") for name in extract.numbers}
        parsers |= {name: (values.as_time, "bad_time") for name in extract.times}
    columns = list(positions)
    parsers = {name: parser for name, parser in parsers.items() if name in columns}
    passthrough_cols = (*records.columns, "_too_long")

    raw = (
        records.selectExpr("*", f"{csv_text.split_fields('record')} AS _fields")
        .selectExpr(
            *records.columns,
            f"size(_fields) > {width} AS _too_long",
            *(f"get(_fields, {positions[name]}) AS {name}" for name in columns),
        )
        .selectExpr(
            *passthrough_cols,
            *(f"{values.null_if_missing(name)} AS _raw_{name}" for name in columns),
        )
    )
    typed = raw.selectExpr(
        "*",
        *(f"{parse(f'_raw_{name}')} AS {name}" for name, (parse, _) in parsers.items()),
        *(f"_raw_{name} AS {name}" for name in columns if name not in parsers),
    )

    parse_failed = {
        name: f"{name} IS NULL AND _raw_{name} IS NOT NULL" for name in parsers
    }
    issue_exprs = ", ".join(
        f"IF({parse_failed[name]}, ('{name}', _raw_{name}, '{reason}'), NULL)::{_PARSE_ISSUE_SCHEMA}"
        for name, (_, reason) in parsers.items()
    )
    # The array is built outside whole-stage codegen, so compute ``problem`` independently of it.
    when_clauses = " ".join(
        f"WHEN {parse_failed[name]} THEN '{reason}'"
        for name, (_, reason) in parsers.items()
    )
    parse_issues = expr(
        f"array_compact(array({issue_exprs}))::array<{_PARSE_ISSUE_SCHEMA}>"
    )
    return typed.withColumn("unreadable", parse_issues).selectExpr(
        *records.columns,
        *columns,
        "unreadable",
        f"CASE WHEN _too_long THEN 'too_many_fields' {when_clauses} END AS problem",
    )
