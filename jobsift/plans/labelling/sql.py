"""DuckDB SQL for the request queue and reply validation."""

from jobsift.plans.sql import (
    CURRENT_ROWS_CTE,
    LABELLED_IDS_SQL,
    has_text_sql,
    is_strict_json_sql,
)

REQUEST_QUEUE_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT job_id, 'Parse the job description into JSON.' || chr(10) || job_description AS prompt,
       length(job_description) AS description_chars, length(job_description) > 10000 AS too_long,
       row_number() OVER (ORDER BY job_id) AS queue_position,
       (5.1 * (row_number() OVER (ORDER BY job_id) - 1))::DOUBLE AS send_after_seconds
FROM current_rows WHERE job_id NOT IN {LABELLED_IDS_SQL} AND {has_text_sql("job_description")}
"""

REPLY_VALIDATION_SQL = f"""
SELECT reply_id, job_id,
       CASE WHEN NOT {has_text_sql("raw_json")} THEN 'empty'
            WHEN NOT {is_strict_json_sql("raw_json")} THEN 'invalid_json'
            WHEN json_type(raw_json) = 'OBJECT' THEN 'object' ELSE 'not_object' END AS verdict,
       CASE WHEN verdict IN ('invalid_json', 'not_object') THEN substr(raw_json, 1, 500) END AS raw_head,
       (row_number() OVER (PARTITION BY job_id ORDER BY reply_id))::INT AS attempt,
       verdict <> 'object' AND reply_id = max(reply_id) OVER (PARTITION BY job_id) AS needs_retry
FROM label_replies
"""
