"""DuckDB reference queries for the cleansing jobs."""

from jobsift.plans.cleansing.postings import CLEANED_COLUMNS
from jobsift.plans.sql import (
    CURRENT_ROWS_CTE,
    WHITESPACE_PATTERN,
    normalise_sql,
    has_text_sql,
    nullify_placeholders_sql,
    trim_sql,
)


def _clean_column_sql(name: str) -> str:
    words_sql = (
        rf"array_to_string(regexp_extract_all(lower({name}), '[\pL\pN+#.]+'), ' ')"
    )
    return f"{nullify_placeholders_sql(words_sql)} AS {name}"


def _extract_years_sql(number_suffix: str, group: int = 1) -> str:
    pattern = f"(?i)(?:^|[^0-9.,])([0-9]{{1,2}}) *{number_suffix} *years?(?:[^a-z]|$)"
    return f"try_cast(regexp_extract(job_description, '{pattern}', {group}) AS INT)"


_RANGE_PATTERN = "(?:-|–|to) *([0-9]{1,2})"

CLEAN_POSTINGS_SQL = f"""
SELECT job_id, ingestion_date, {", ".join(map(_clean_column_sql, CLEANED_COLUMNS))},
       count(*) OVER (PARTITION BY job_id, ingestion_date) AS merged_rows
FROM staged_postings QUALIFY row_number() OVER (PARTITION BY job_id, ingestion_date ORDER BY source_file DESC) = 1
"""

POSTED_DATES_SQL = f"""
WITH texts AS (
    SELECT job_id, ingestion_date, {normalise_sql("reposted_info")} AS info,
           regexp_extract(info, '^(?:reposted ?)?([0-9]{{1,3}}) (minute|hour|day|week|month)s? ago$',
                          ['amount', 'unit']) AS age
    FROM staged_postings),
dated AS (
    SELECT *, CASE
        WHEN age.unit <> '' THEN ingestion_date
            - try_cast(age.amount AS INT)
            * CASE age.unit WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 ELSE 0 END
        WHEN info SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_strptime(info, '%Y-%m-%d')::DATE
        WHEN info SIMILAR TO '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}' THEN try_strptime(info, '%d/%m/%Y')::DATE
    END AS posted FROM texts)
SELECT job_id, min(posted) AS posted_date, count(posted) AS dated_rows, count(*) - count(posted) AS undated_rows,
       coalesce(bool_or(starts_with(info, 'reposted')), false) AS reposted
FROM dated GROUP BY job_id
"""

REQUIRED_YEARS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
found AS (
    SELECT job_id, {_extract_years_sql(_RANGE_PATTERN)} AS range_min, {_extract_years_sql(_RANGE_PATTERN, 2)} AS years_max, {_extract_years_sql("[+]")} AS at_least,
           {_extract_years_sql("")} AS alone
    FROM current_rows)
SELECT job_id,
       CASE WHEN range_min NOTNULL THEN 'range' WHEN at_least NOTNULL THEN 'plus' WHEN alone NOTNULL THEN 'single'
            ELSE 'none' END AS phrase_kind,
       coalesce(range_min, at_least, alone) AS years_min, years_max
FROM found
"""

WORK_MODELS_SQL = f"""
WITH standard AS (
    SELECT job_id, model,
           model.remote_status IN ('Fully Remote', 'Remote (Region Specific)', 'Hybrid', 'Office-based') AS stays,
           list_sort(list_distinct([
               array_to_string([upper(substr(word, 1, 1)) || lower(substr(word, 2))
                                FOR word IN regexp_split_to_array({trim_sql("place")}, '{WHITESPACE_PATTERN}+')], ' ')
               FOR place IN coalesce(model.locations, []) IF {has_text_sql("place")}])) AS places
    FROM (SELECT job_id, location_and_work_model AS model FROM posting_labels))
SELECT job_id, places AS locations, CASE WHEN stays THEN model.remote_status ELSE 'Not Specified' END AS remote_status,
       CASE WHEN stays OR len(places) > 0 THEN 'Specific Location / Remote Status Identified'
            ELSE 'Not Specified' END AS specification_level,
       model.specification_level IS DISTINCT FROM specification_level AS level_changed
FROM standard
"""
