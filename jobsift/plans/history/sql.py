"""DuckDB SQL queries for the history tables and reports."""

from jobsift.plans.sql import (
    CURRENT_ROWS_CTE,
    LATEST_DATE_SQL,
    normalise_sql,
    nullify_placeholders_sql,
)

EXTRACTED_ROWS_SQL = """
SELECT job_id, ingestion_date, source_file, job_title, company_name, job_description,
       job_id NOT IN (SELECT job_id FROM staged_postings WHERE ingestion_date <= DATE '2025-02-02') AS is_new
FROM staged_postings WHERE ingestion_date > DATE '2025-02-02'
"""

POSTING_VERSIONS_SQL = """
WITH days AS (
    SELECT *, to_json([job_title, company_name, location, workplace_type, job_description])::VARCHAR AS content
    FROM staged_postings QUALIFY row_number() OVER (PARTITION BY job_id, ingestion_date ORDER BY source_file DESC) = 1),
changes AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY job_id ORDER BY ingestion_date) AS changed
    FROM days),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY job_id ORDER BY ingestion_date))::INT AS version_no FROM changes)
SELECT job_id, version_no, min(ingestion_date) AS valid_from,
       lead(min(ingestion_date)) OVER (PARTITION BY job_id ORDER BY version_no) AS valid_to, count(*) AS days_seen,
       job_title, company_name, location, workplace_type, length(job_description) AS description_chars
FROM numbered GROUP BY job_id, version_no, job_title, company_name, location, workplace_type, job_description
"""

LIFETIMES_SQL = f"""
WITH days AS (
    SELECT DISTINCT job_id, ingestion_date,
           dense_rank() OVER (ORDER BY ingestion_date)
           - dense_rank() OVER (PARTITION BY job_id ORDER BY ingestion_date) AS spell
    FROM staged_postings)
SELECT job_id, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       last_seen - first_seen + 1 AS span_days, count(*) AS days_seen, count(DISTINCT spell) AS spells,
       max(spell_days) AS longest_spell, max(ingestion_date) = {LATEST_DATE_SQL} AS still_open
FROM (SELECT *, count(*) OVER (PARTITION BY job_id, spell) AS spell_days FROM days) GROUP BY job_id
"""

CHURN_SQL = """
WITH days AS (SELECT ingestion_date, list(DISTINCT job_id) AS ids FROM staged_postings GROUP BY 1),
compared AS (
    SELECT *, lag(ingestion_date) OVER by_date AS previous_date, lag(ids, 1, []) OVER by_date AS previous_ids
    FROM days WINDOW by_date AS (ORDER BY ingestion_date)),
debuts AS (
    SELECT first_seen AS ingestion_date, count(*) AS debuts
    FROM (SELECT min(ingestion_date) AS first_seen FROM staged_postings GROUP BY job_id) GROUP BY 1)
SELECT ingestion_date, previous_date, len(ids) AS active, coalesce(debuts, 0) AS first_time,
       len(list_intersect(ids, previous_ids)) AS continued, active - first_time - continued AS returned,
       len(previous_ids) - continued AS gone
FROM compared LEFT JOIN debuts USING (ingestion_date)
"""

APPLICANT_TRENDS_SQL = """
WITH daily AS (
    SELECT job_id, ingestion_date, max(try_cast(digits AS BIGINT)) AS reading
    FROM (SELECT *, regexp_extract(replace(applicant_count, ',', ''), '[0-9]+') AS digits FROM staged_postings)
    WHERE length(digits) BETWEEN 1 AND 9 GROUP BY ALL)
SELECT job_id, count(*) AS readings,
       min(ingestion_date) AS first_date, arg_min(reading, ingestion_date) AS first_count,
       max(ingestion_date) AS last_date, arg_max(reading, ingestion_date) AS last_count,
       (last_count - first_count) / nullif(last_date - first_date, 0) AS per_day
FROM daily GROUP BY job_id
"""

REPOST_GROUPS_SQL = f"""
WITH RECURSIVE {CURRENT_ROWS_CTE},
postings AS (
    SELECT job_id, first_seen, {nullify_placeholders_sql(normalise_sql("company_name"))} AS company,
           {nullify_placeholders_sql(normalise_sql("job_title"))} AS title, {nullify_placeholders_sql(normalise_sql("location"))} AS place,
           {nullify_placeholders_sql(normalise_sql("job_description"))} AS description
    FROM current_rows),
links AS (
    SELECT a.job_id, b.job_id AS other FROM postings a JOIN postings b USING (company, title, place)
    UNION SELECT a.job_id, b.job_id FROM postings a JOIN postings b USING (company, description)),
reached AS (
    SELECT job_id, job_id AS other FROM postings
    UNION SELECT reached.job_id, links.other FROM reached JOIN links ON links.job_id = reached.other)
SELECT reached.job_id, min(other) AS group_id, count(*) AS group_size, min(first_seen) AS group_first_seen
FROM reached JOIN postings ON postings.job_id = other GROUP BY 1
"""
