"""SQL expressions that parse the extracts' CSV dialect from string columns.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Empty lines and a byte-order mark are skipped.

``from_csv`` is not suitable here: it parses a single record, binds fields by position and requires
the same schema for every row, whereas each upload has many records and its own header. The regexes
use possessive quantifiers, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def strip_bom(text: str) -> str:
    return rf"IF(startswith({text}, '﻿'), substring({text}, 2), {text})"


def records(text: str) -> str:
    """Split CSV text into an array of records, including the header."""
    return f"regexp_extract_all({strip_bom(text)}, r'{_RECORD}', 0)"


def split_fields(record: str) -> str:
    """Split a record into an array of unquoted fields. Most have no quotes and use a plain split."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"
    content = r"""regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', '$1')"""
    unquoted = f"""IF(startswith(field, '"'), replace({content}, '""', '"'), field)"""
    return f"""IF(contains({record}, '"'),
                  transform({raw_fields}, field -> {unquoted}), split({record}, ',', -1))"""


def first_record(text: str) -> str:
    """Extract the header line, or an empty string if the text is null or has no records."""
    return f"coalesce(regexp_extract({strip_bom(text)}, r'{_RECORD}', 0), '')"


def column_names(header: str) -> str:
    """Split a header line into column names. An empty line yields an empty array."""
    return f"IF({header} = '', array(), {split_fields(header)})"


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"""(contains({line}, '"') AND {line} RLIKE r'{_UNCLOSED_QUOTE_PATTERN}')"""
