"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from jobsift.plans.sql import LANDED_CTE, SKILLS_CTE, SNAPSHOT_CTE

# When all files arrive in one batch, each key is loaded from its first file in path order.
ADDED_KEYS_SQL = f"""
WITH {LANDED_CTE}
SELECT job_id, ingestion_date, landing_path, count(*) AS row_count
FROM landed ANTI JOIN staged_postings USING (job_id, ingestion_date)
WHERE job_id IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY 1, 2, 3
QUALIFY landing_path = min(landing_path) OVER (PARTITION BY job_id, ingestion_date)
"""

FIRST_SIGHTINGS_SQL = """
SELECT search_id, job_id, sighting_id, seen_at, page_num, scroll_pass FROM card_sightings WHERE job_id <> ''
QUALIFY row_number() OVER (PARTITION BY search_id, job_id ORDER BY seen_at, sighting_id) = 1
"""

HOURLY_PROGRESS_SQL = """
SELECT date_trunc('hour', seen_at) AS hour_start, search_location, count(*) AS sightings,
       count(*) FILTER (coalesce(job_id, '') = '') AS without_id, count(DISTINCT search_id) AS searches,
       max(page_num) AS deepest_page
FROM (SELECT DISTINCT * FROM card_sightings) GROUP BY 1, 2
"""

DAILY_DEMAND_SQL = f"""
WITH {SKILLS_CTE}
SELECT ingestion_date, skill, count(DISTINCT job_id) AS postings
FROM staged_postings JOIN skills USING (job_id) GROUP BY 1, 2
"""

COMPANY_CHART_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, company_name))::INT AS item_rank, ingestion_date, company_name,
       count(*) AS frequency, (SELECT count(*) FROM snapshot) AS total_jobs
FROM snapshot WHERE company_name IS NOT NULL GROUP BY ingestion_date, company_name QUALIFY item_rank <= 15
"""
