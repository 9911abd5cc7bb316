"""DuckDB SQL queries for the skipped files report and the label export."""

from jobsift.plans.sql import is_strict_json_sql

SKIPPED_FILES_SQL = f"""
SELECT source_file,
       CASE WHEN NOT ends_with(source_file, '.json') THEN 'other_file'
            WHEN body IS NULL THEN 'unreadable'
            WHEN NOT {is_strict_json_sql("body")} THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason,
       length(body) AS body_chars
FROM json_files WHERE reason IS NOT NULL
"""

LABEL_DOCUMENTS_SQL = """
SELECT job_id, to_json(posting_labels)::VARCHAR AS document FROM posting_labels WHERE job_id IS NOT NULL
"""
