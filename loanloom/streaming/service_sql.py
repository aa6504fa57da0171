"""DuckDB reference queries for the final state of the upload folders and run triggers."""

from loanloom.operators.uploads import REQUIRED_FILES
from loanloom.plans.uploads_sql import STORED_FILES

UPLOAD_LANDING = f"""
SELECT session_id, file_name, file_id, count(*) OVER entry AS version_count,
       strlen(coalesce(file_text, '')) AS size_bytes, sha256(coalesce(file_text, '')) AS sha256
FROM ({STORED_FILES})
WINDOW entry AS (PARTITION BY session_id, file_name)
QUALIFY file_id = max(file_id) OVER entry
"""

RUN_TRIGGERS = f"""
WITH sessions AS (
    SELECT session_id, count(*) AS names, max(first_at) AS complete_at
    FROM (SELECT session_id, min(received_at) AS first_at FROM ({STORED_FILES})
          WHERE file_name IN {REQUIRED_FILES} GROUP BY session_id, file_name)
    GROUP BY session_id)
SELECT DISTINCT request_id, session_id, coalesce(names, 0)::INTEGER AS files_present,
       CASE WHEN names = 5 THEN IF(complete_at <= received_at, 'immediate', 'delayed')
            ELSE 'waiting' END AS status,
       CASE WHEN names = 5 THEN greatest(complete_at, received_at) END AS released_at
FROM run_requests LEFT JOIN sessions USING (session_id)
"""
