"""DuckDB SQL queries that reproduce the results of the ingest jobs."""

from jobsift.plans.sql import LANDED_CTE, WHITESPACE_PATTERN
from jobsift.schemas import STAGING_COLUMNS


def _slugify_sql(expr: str) -> str:
    sanitised = (
        rf"""regexp_replace(substr({expr}, 1, 50), '[\\/*?:"<>|''.]', '', 'g')"""
    )
    return f"trim(regexp_replace({sanitised}, '{WHITESPACE_PATTERN}+', '_', 'g'), '_')"


_FILENAME_PREDICATE = r"regexp_matches(landing_path, '(^|/)postings_[^/]*\.parquet$')"

RAW_ZONE_PAGES_SQL = f"""
SELECT run_at,
       printf('board_%s_%s_p%02d_id%s.html', {_slugify_sql("keywords")}, {_slugify_sql("search_location")}, page_num, card_job_id)
           AS file_name,
       max(page_id) AS page_id, arg_max(length(html), page_id) AS html_chars, count(*) AS captures
FROM job_pages
WHERE keywords IS NOT NULL AND search_location IS NOT NULL AND page_num IS NOT NULL
  AND card_job_id IS NOT NULL AND html IS NOT NULL
GROUP BY 1, 2
"""

TABLE_SIZES_SQL = """
SELECT 'staging' AS table_name, ingestion_date::VARCHAR AS load_day, count(*) AS row_count,
       count(DISTINCT job_id) AS distinct_ids, count(*) - count(job_id) AS null_ids
FROM staged_postings GROUP BY ingestion_date
UNION ALL
SELECT 'labels', 'all', count(*), count(DISTINCT job_id), count(*) - count(job_id) FROM posting_labels
"""

LANDING_FILES_SQL = f"""
WITH {LANDED_CTE}
SELECT landing_path,
       nullif(regexp_extract(landing_path, '(?s)^[^:/]+://([^/]+)/(.+)$', 1), '') AS bucket,
       nullif(regexp_extract(landing_path, '(?s)^[^:/]+://([^/]+)/(.+)$', 2), '') AS object_key,
       string_split(landing_path, '/')[-1] AS base_name,
       {_FILENAME_PREDICATE} AS name_matches,
       any_value(ingestion_date) AS file_date,
       count(*) AS records,
       landing_path IS NOT DISTINCT FROM (SELECT max(landing_path) FROM landed WHERE {_FILENAME_PREDICATE}) AS is_latest
FROM landed GROUP BY landing_path
"""

ALREADY_STAGED_KEYS_SQL = f"""
WITH {LANDED_CTE}
SELECT * FROM (SELECT job_id, ingestion_date, count(*) AS landed_rows FROM landed GROUP BY ALL)
JOIN (SELECT job_id, ingestion_date, count(*) AS staged_rows FROM staged_postings GROUP BY ALL)
USING (job_id, ingestion_date)
"""

DRY_RUN_LOADS_SQL = f"""
WITH {LANDED_CTE},
fates AS (
    SELECT *, CASE WHEN job_id IS NULL THEN 'no_id'
                   WHEN EXISTS (FROM staged_postings s
                                WHERE s.job_id = l.job_id AND s.ingestion_date = l.ingestion_date) THEN 'staged'
                   ELSE 'new' END AS fate
    FROM landed l WHERE ingestion_date IS NOT NULL)
SELECT landing_path, ingestion_date, count(*) AS records,
       count(*) FILTER (fate = 'no_id') AS null_id_rows,
       count(*) FILTER (fate = 'staged') AS existing_rows,
       count(*) FILTER (fate = 'new') AS new_rows,
       count(DISTINCT job_id) FILTER (fate = 'new') AS new_ids,
       (SELECT count(*) FROM staged_postings) + count(*) FILTER (fate = 'new') AS total_after
FROM fates GROUP BY landing_path, ingestion_date
"""

DATED_STORE_SQL = f"""
WITH {LANDED_CTE}
SELECT ingestion_date AS scrape_date, landing_path, count(*) AS row_count, count(DISTINCT job_id) AS distinct_ids,
       count(*) - count(job_id) AS null_ids, count(*) OVER (PARTITION BY ingestion_date) AS uploads
FROM landed WHERE ingestion_date IS NOT NULL GROUP BY ingestion_date, landing_path
QUALIFY landing_path = max(landing_path) OVER (PARTITION BY ingestion_date)
"""

LATEST_FILE_ROWS_SQL = f"""
WITH {LANDED_CTE}
SELECT {", ".join(STAGING_COLUMNS)} FROM landed ANTI JOIN staged_postings USING (job_id, ingestion_date)
WHERE landing_path = (SELECT max(landing_path) FROM landed WHERE {_FILENAME_PREDICATE})
  AND job_id IS NOT NULL AND ingestion_date IS NOT NULL
"""

BACKFILL_GROWTH_SQL = f"""
WITH {LANDED_CTE},
added AS (
    SELECT job_id, ingestion_date FROM landed ANTI JOIN staged_postings USING (job_id, ingestion_date)
    WHERE job_id IS NOT NULL AND ingestion_date IS NOT NULL
    QUALIFY landing_path = min(landing_path) OVER (PARTITION BY job_id, ingestion_date))
SELECT ingestion_date, count(*) FILTER (NOT is_added) AS rows_before, count(*) FILTER (is_added) AS rows_added,
       count(*) AS rows_after, count(DISTINCT job_id) AS ids_after
FROM (SELECT *, true AS is_added FROM added UNION ALL SELECT job_id, ingestion_date, false FROM staged_postings)
GROUP BY ingestion_date
"""
