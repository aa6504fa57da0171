from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from loanloom.plans.ingest import replaced_upload_changes
from loanloom.plans.uploads_sql import STORED_FILES
from loanloom.schemas import DEPOSITS
from tests import books
from tests.brute_force import parse_uploaded_files
from tests.comparing import assert_rows_equal, fetch_sql_rows

HEADER = ",".join(DEPOSITS.columns)

# Synthetic versions of a single file, some deliberately malformed.
VERSIONS = [
    f"{HEADER}\n12,0,NA\n12,0,NA\n7,1,1e999\n",
    f'x,{HEADER}\r\n?,bad,0,0\r\n?,12.0,-0,\r\n?,"12",0e3\r\n?,7,1,2e999',
    f"{HEADER}\n12,0,NA\n7,1,1e999\n12,0,NA\n",
    f"{HEADER}\n12,0,NA\n12,NA,0\n",
    None,
    "misnamed\n1\n",
]


@pytest.fixture(scope="module")
def resent_dir(tmp_path_factory):
    batch_fields = dict(session_id=1, batch_no=1, received_at=datetime(2024, 1, 1))
    files = [
        dict(batch_fields, file_id=n, file_name=DEPOSITS.file_name, file_text=text)
        for n, text in enumerate(VERSIONS)
    ]
    return books.write_tables(
        tmp_path_factory.mktemp("resent"), {"upload_files": files}
    )


def loaded(file):
    valid_records = (
        ()
        if file.missing
        else (record for record in file.records if not record["malformed"])
    )
    return [tuple(record["values"].values()) for record in valid_records]


@pytest.mark.parametrize("folder", ["medium_dir", "resent_dir", "empty_dir"])
def test_replaced_upload_changes_match_diff_of_parsed_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = parse_uploaded_files(data_dir)
    versions = defaultdict(list)
    expected = []
    query = (
        f"SELECT file_id, session_id, file_name FROM ({STORED_FILES}) ORDER BY file_id"
    )
    for file_id, *file_key in fetch_sql_rows(data_dir, query):
        if file_id in files:
            versions[tuple(file_key)].append(file_id)
    for file_key, file_ids in versions.items():
        for previous_id, file_id in pairwise(file_ids):
            old_rows = loaded(files[previous_id])
            new_rows = loaded(files[file_id])
            old, new = Counter(old_rows), Counter(new_rows)
            counts = (counter.total() for counter in (old & new, new - old, old - new))
            expected.append(
                (file_id, *file_key, previous_id, *counts, old_rows == new_rows)
            )
    assert_rows_equal(replaced_upload_changes(spark, data_dir), expected)
