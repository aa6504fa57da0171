"""Row-by-row reference implementation of CSV and JSON parsing, using the standard library."""

import csv
import io
import json
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from loanloom.functions.values import MISSING_TOKENS
from loanloom.schemas import EXTRACTS

EXTRACTS_BY_FILE_NAME = {extract.file_name: extract for extract in EXTRACTS}

csv.field_size_limit(2**30)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def parse_number(field):
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    )
    return float(field) if is_number else None


def parse_key(field):
    if parse_number(field) is None:
        return None
    value = Decimal(field)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None


class ParsedFile:
    """An uploaded extract, parsed into a ``header`` and per-record values and parse errors."""

    def __init__(self, upload):
        self.upload = upload
        self.extract = EXTRACTS_BY_FILE_NAME[upload["file_name"]]
        text = (upload["file_text"] or "").removeprefix("﻿")
        self.header, *data_rows = [
            row for row in csv.reader(io.StringIO(text)) if row
        ] or [[]]
        self.missing = sorted(set(self.extract.columns) - set(self.header))
        self.records = [self._record(fields) for fields in data_rows]

    @property
    def status(self):
        if self.missing:
            return "missing_columns"
        return (
            "malformed"
            if any(record["malformed"] for record in self.records)
            else "clean"
        )

    def _record(self, fields):
        values, parse_errors = {}, []
        for name in self.extract.columns:
            index = self.header.index(name) if name in self.header else len(fields)
            raw = (
                fields[index]
                if index < len(fields) and fields[index] not in MISSING_TOKENS
                else None
            )
            values[name] = raw
            if raw is not None and name not in self.extract.texts:
                is_key = name in self.extract.keys
                values[name] = parse_key(raw) if is_key else parse_number(raw)
                if values[name] is None:
                    parse_errors.append(
                        (name, raw, "bad_key" if is_key else "bad_number")
                    )
        is_malformed = bool(parse_errors) or len(fields) > len(self.header)
        return {"values": values, "unreadable": parse_errors, "malformed": is_malformed}


def parse_uploaded_files(data_dir):
    uploads = read_table_rows(data_dir, "upload_files")
    return {
        u["file_id"]: ParsedFile(u)
        for u in uploads
        if u["file_name"] in EXTRACTS_BY_FILE_NAME
    }


def parse_body(body):
    """Parse a request body and return its status and computation ID."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return "bad_json", None
    if not isinstance(payload, dict) or "ID" not in payload:
        return "no_id", None
    if payload["ID"] is None or isinstance(payload["ID"], str):
        return "valid", payload["ID"]
    return "valid", json.dumps(payload["ID"], separators=(",", ":"), ensure_ascii=False)
