"""Small loan books and service logs for tests. All persons, loans and uploads are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.schemas import ACCOUNTS, DEPOSITS, EXTRACTS, PAYMENTS, PERSONS, RELATIONS

TIMESTAMP_TYPE = pa.timestamp("us")


def _build_arrow_schema(extract, **extra_fields):
    return pa.schema(
        {
            "row_ord": pa.int64(),
            **dict.fromkeys(extract.keys, pa.int64()),
            **dict.fromkeys(extract.numbers, pa.float64()),
            **dict.fromkeys(extract.texts, pa.string()),
            **extra_fields,
            "recorded_at": TIMESTAMP_TYPE,
        }
    )


SCHEMAS = {
    "loan_relations": _build_arrow_schema(RELATIONS, holder_role=pa.string()),
    "loan_accounts": _build_arrow_schema(ACCOUNTS),
    "deposit_accounts": _build_arrow_schema(DEPOSITS),
    "loan_payments": _build_arrow_schema(
        PAYMENTS, payment_ref=pa.string(), paid_at=TIMESTAMP_TYPE
    ),
    "persons": _build_arrow_schema(PERSONS),
    "upload_files": pa.schema(
        {
            "file_id": pa.int64(),
            "session_id": pa.int64(),
            "batch_no": pa.int32(),
            "received_at": TIMESTAMP_TYPE,
            "file_name": pa.string(),
            "file_text": pa.string(),
        }
    ),
    "run_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "session_id": pa.int64(),
            "received_at": TIMESTAMP_TYPE,
            "request_body": pa.string(),
        }
    ),
}

# A loan book small enough to verify by hand; see test_worked_example.py.
WORKED_EXAMPLE = {
    "ca_relation_typed.csv": """person_key,account_key,role
1,10,owner
2,10,co-owner
1,11,owner
3,11,co-owner
2,12,owner
4,13,owner
5,14,owner
6,15,owner
7,99,owner
""",
    "account_typed.csv": f"""{",".join(ACCOUNTS.columns)}
10,2.5,1,12,10,0,1000,500
11,3.0,1,24,9999,5,2000,0
12,4.0,3,36,80,20,3000,
13,3.5,1,48,70,10,4000,900
14,5.0,6,60,,0,5000,100
15,4.5,3,72,71,30,6000,200
16,2.0,1,12,0,0,7000,300
""",
    "deposit_account_typed.csv": """person_key,accounting_balance,available_balance
1,100,90
1,200,180
2,50,
3,999,999
""",
    "payment_typed.csv": """account_key,capital_amount,payinterest,payexpenses
10,10,1,0
10,20,2,0
10,20,2,0
11,99,9,9
12,30,3,1
15,40,4,2
15,50,5,2
""",
    "person_typed.csv": """person_key,marital_status,gender
1,married,F
2,divorced,M
3,widowed,F
4,,F
6,married,NA
""",
}


def write_files(folder, contents_by_name):
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_tables(folder, tables, part="part-0"):
    """Add one Parquet file to each table. Omitted columns are null; ``row_ord`` auto-increments."""
    for name, schema in SCHEMAS.items():
        rows = [{"row_ord": n, **row} for n, row in enumerate(tables.get(name, ()), 1)]
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path / "_writing")
        (path / "_writing").replace(path / f"{part}.parquet")
    return str(folder)


def relations(*pairs):
    return [{"person_key": person, "account_key": account} for person, account in pairs]


def loans(*delays, **columns):
    """Build a loan book in which person n holds account n, with the given delays and columns."""
    accounts = [
        {
            "account_key": n,
            "delay_days": delay,
            **{name: columns[name][n] for name in columns},
        }
        for n, delay in enumerate(delays)
    ]
    holders = relations(*((n, n) for n in range(len(delays))))
    return {"loan_relations": holders, "loan_accounts": accounts}


def make_edge_case_tables(seed):
    """Generate all seven tables with nulls, NaNs, duplicates and hot keys, in shuffled row order."""
    rng = random.Random(seed)

    def random_timestamp():
        hours = rng.choice([0, 0, 24, 25, *range(-400, 400, 37)])
        return datetime(2024, 7, 1) + timedelta(hours=hours)

    def random_key(hot_key):
        return rng.choices([None, hot_key, rng.randrange(-3, 50)], [1, 4, 10])[0]

    def random_number():
        return rng.choice(
            [None, math.nan, 0.0, -0.0, 1.0, 3.0, *(rng.gauss(50, 99),) * 4]
        )

    def generate_rows(extract, min_rows, initial_rows=(), **column_generators):
        rows = [*initial_rows]
        while len(rows) < min_rows:
            row = {name: random_key(hot_key=5) for name in extract.keys}
            row |= {name: random_number() for name in extract.numbers}
            row |= {name: generate() for name, generate in column_generators.items()}
            row["recorded_at"] = rng.choice(
                [None, random_timestamp(), random_timestamp(), random_timestamp()]
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
        rows = [{**row, "row_ord": 3 * n} for n, row in enumerate(rows)]
        return rng.sample(rows, len(rows))

    delays = [None, math.nan, -4.0, 0.0, 56.0, 57.0, 66.0]
    statuses = [
        None,
        "married",
        "Married",
        "single",
        "single ",
        "séparé",
        "",
        "it's",
        "\U0001f600",
    ]
    file_names = [extract.file_name for extract in EXTRACTS] * 5
    file_names += [
        None,
        "",
        "csv",
        ".csv",
        "A.CSV",
        "a.csv",
        "a.csv ",
        "notes.",
        "../up.csv",
    ]
    uploads = [
        {
            "file_id": n,
            "session_id": rng.choice([1, 1, *range(1, 8)]),
            "batch_no": rng.randrange(1, 5),
            "received_at": random_timestamp(),
            "file_name": rng.choice(file_names),
            "file_text": rng.choice([None, "", f"﻿a,é\r\n{n}"]),
        }
        for n in range(160)
    ]
    requests = [
        {
            "request_id": n,
            "session_id": rng.choice([1, 1, *range(10)]),
            "received_at": random_timestamp(),
        }
        for n in range(50)
    ]
    return {
        "loan_relations": generate_rows(
            RELATIONS,
            160,
            initial_rows=relations((5, 5), (8, None), (None, 20)),
            holder_role=lambda: rng.choice([None, "owner", "guarantor"]),
        ),
        "loan_accounts": generate_rows(
            ACCOUNTS, 70, delay_days=lambda: rng.choice(delays)
        ),
        "deposit_accounts": generate_rows(DEPOSITS, 25),
        "loan_payments": generate_rows(
            PAYMENTS,
            90,
            payment_ref=lambda: rng.choice(
                [None, "hot", "HOT", f"r{rng.randrange(40)}"]
            ),
            paid_at=lambda: rng.choice([None, random_timestamp(), random_timestamp()]),
        ),
        "persons": generate_rows(
            PERSONS,
            45,
            person_key=lambda: rng.choice([None, *range(40)]),
            marital_status=lambda: rng.choice(statuses),
            gender=lambda: rng.choice([None, "F", "M", "m"]),
        ),
        "upload_files": rng.sample(uploads, len(uploads)),
        "run_requests": rng.sample(
            requests + requests[::7], len(requests) + len(requests[::7])
        ),
    }
