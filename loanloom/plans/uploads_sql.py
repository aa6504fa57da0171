"""DuckDB SQL equivalents of the upload jobs."""

from loanloom.operators.requests import FILE_ID_COLUMNS
from loanloom.operators.uploads import REQUIRED_FILES

ADMIT_UPLOAD_FILES = """
SELECT file_id, file_name,
       IF(contains(file_name, '.'), lower(string_split(file_name, '.')[-1]), NULL) AS extension,
       coalesce(ends_with(lower(file_name), '.csv'), false) AS is_admitted
FROM upload_files
"""

STORED_FILES = """
SELECT * FROM upload_files WHERE file_name IS NOT NULL
QUALIFY bool_and(ends_with(lower(file_name), '.csv'))
        OVER (PARTITION BY session_id, batch_no ORDER BY file_id)
"""

LAND_UPLOAD_BATCHES = f"""
WITH stored AS (
    SELECT file_id, file_id = max(file_id) OVER (PARTITION BY session_id, file_name) AS is_current
    FROM ({STORED_FILES}))
SELECT session_id, batch_no,
       CASE WHEN count(file_name) = 0 THEN 'No files uploaded'
            WHEN count(is_current) < count(file_name) THEN 'Invalid file(s) uploaded'
            ELSE 'File received' END AS message,
       count(file_name) AS files_sent, count(is_current) AS files_stored,
       count(*) FILTER (is_current) AS files_current,
       min(file_id) FILTER (NOT ends_with(lower(file_name), '.csv')) AS rejected_file_id
FROM upload_files LEFT JOIN stored USING (file_id) GROUP BY session_id, batch_no
"""

_LATEST_FILE_IDS = ", ".join(
    f"max(file_id) FILTER (file_name = '{name}') AS {column}"
    for name, column in zip(REQUIRED_FILES, FILE_ID_COLUMNS)
)

RUN_REQUEST_READINESS = f"""
SELECT request_id, r.session_id, {_LATEST_FILE_IDS},
       count(DISTINCT file_name) FILTER (file_name IN {REQUIRED_FILES}) = 5 AS is_ready
FROM run_requests r
LEFT JOIN ({STORED_FILES}) f ON f.session_id = r.session_id AND f.received_at <= r.received_at
GROUP BY request_id, r.session_id
"""
