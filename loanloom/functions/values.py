"""SQL expressions that parse keys, numbers, timestamps and missing values from strings.

A plain cast is too lenient: it accepts ``12d`` and ``Infinity`` as doubles, and it loses precision
on a long key written as ``9007199254740993.0``.
"""

from __future__ import annotations

# Null markers written by spreadsheet and statistics tools. They must match the entire field.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


def null_if_missing(field: str) -> str:
    """Replace any of the ``MISSING_TOKENS`` with null."""
    return f"IF({field} IN {MISSING_TOKENS}, NULL, {field})"


def as_number(field: str) -> str:
    """Parse a decimal number with optional sign, exponent and padding; null if invalid."""
    return f"IF({field} RLIKE r'{_NUMBER_PATTERN}', try_cast({field} AS double), NULL)"


def as_time(field: str) -> str:
    """Parse an ISO date with optional time of day as ``timestamp_ntz``; null if invalid."""
    return f"try_cast({field} AS timestamp_ntz)"


def as_key(field: str) -> str:
    """Parse a key as ``bigint``; null unless its exact value is an integer that fits in 64 bits.

    A valid key has at most 19 significant digits, so ``decimal(38, 19)`` represents any candidate
    exactly. The range check as a double guards the decimal cast against extreme exponents. This
    slow path only handles rare formats and is wrapped in a lambda to keep it out of codegen, where
    it would make the generated code too large for the JVM to compile.
    """
    significant_digits = "btrim(regexp_replace(key, r'[eE].*|[^0-9]', ''), '0')"
    decimal_value = "try_cast(key AS decimal(38, 19))"
    slow_path = f"""CASE
        WHEN key NOT RLIKE r'{_NUMBER_PATTERN}' OR length({significant_digits}) > 19 THEN NULL
        WHEN {significant_digits} = '' THEN 0
        WHEN abs(try_cast(key AS double)) NOT BETWEEN 1 AND 1e19 THEN NULL
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS bigint)
    END"""
    return f"""IF({field} IS NULL OR {field} RLIKE r'{_SHORT_INTEGER_PATTERN}', try_cast({field} AS bigint),
                  transform(array({field}), key -> {slow_path})[0])"""
