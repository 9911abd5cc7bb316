"""DuckDB SQL queries for the dashboard tables."""

from jobsift.plans.sql import (
    LABELLED_IDS_SQL,
    LATEST_DATE_SQL,
    SNAPSHOT_CTE,
    WEEK_START_SQL,
    has_text_sql,
    union_all_sql,
)
from jobsift.schemas import LEAF_BY_NAME, LEAVES, STAGING_COLUMNS


def _chart_items_cte(source_table: str) -> str:
    exprs_by_path = {name: f"{name}::VARCHAR" for name in STAGING_COLUMNS}
    exprs_by_path |= {
        leaf.path: f"unnest({leaf.path})" if leaf.is_list else f"{leaf.path}::VARCHAR"
        for leaf in LEAVES
    }
    items_sql = union_all_sql(
        f"SELECT job_id, ingestion_date, '{path}' AS chart_path, {expr} AS item FROM {source_table}"
        for path, expr in exprs_by_path.items()
    )
    return f"items AS (SELECT * FROM ({items_sql}) WHERE item IS NOT NULL)"


def _most_frequent_sql(column: str) -> str:
    return f"""(SELECT {column} FROM pairs WHERE ingestion_date = days.ingestion_date AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    """Round a ratio half-even to one decimal. Scaling by 10 first makes ties end in .5, which is exact in a double."""
    return f"round_even(10 * {numerator} / nullif({denominator}, 0), 0) / 10"


def _join_list_sql(field_name: str) -> str:
    return f"array_to_string(list_filter({LEAF_BY_NAME[field_name].path}, lambda item: {has_text_sql('item')}), '; ')"


_TAB_SQL = """CASE WHEN chart_group = 'general' THEN 'General'
    WHEN 'programming_languages' IN string_split(chart_path, '.')[:-2] THEN 'Programming Languages'
    WHEN 'data_architecture_concepts' IN string_split(chart_path, '.')[:-2] THEN 'Data Architecture Concepts'
    WHEN 'technical_skills' IN string_split(chart_path, '.')[:-2] THEN 'Core Technical Skills'
    WHEN 'required_qualifications' IN string_split(chart_path, '.')[:-2] THEN 'Other Qualifications'
    ELSE 'Miscellaneous' END"""

SNAPSHOT_OVERVIEW_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT job_id, ingestion_date, source_file, job_title, company_name, location, workplace_type, job_description,
       job_summary.role_title, job_summary.role_seniority, job_summary.visa_sponsorship,
       company_information.company_type, location_and_work_model.remote_status,
       required_qualifications.experience_years_min, required_qualifications.technical_skills.cloud_platforms
FROM snapshot
"""

DAILY_KPIS_SQL = f"""
WITH pairs AS (
    SELECT *, job_summary.role_title AS role_title, required_qualifications.experience_years_min AS least_years
    FROM staged_postings JOIN posting_labels USING (job_id)),
days AS (SELECT ingestion_date, count(*) AS staged_rows FROM staged_postings GROUP BY 1)
SELECT days.ingestion_date, staged_rows, count(job_id) AS total_jobs,
       count(DISTINCT company_name) AS unique_companies,
       {_round_half_even_sql("sum(least_years)", "count(least_years)")} AS avg_min_exp,
       {_most_frequent_sql("role_title")} AS common_role,
       {_most_frequent_sql("location")} AS common_location,
       {_round_half_even_sql("100 * count(*) FILTER (workplace_type ILIKE '%remote%')", "count(job_id)")} AS remote_percentage
FROM days LEFT JOIN pairs USING (ingestion_date) GROUP BY days.ingestion_date, staged_rows
"""

LATEST_KPIS_SQL = f"""
SELECT coalesce(total_jobs, 0) AS total_jobs, coalesce(unique_companies, 0) AS unique_companies, avg_min_exp,
       common_role, common_location, remote_percentage, ingestion_date::VARCHAR AS latest_ingestion_date
FROM (SELECT {LATEST_DATE_SQL} AS ingestion_date) LEFT JOIN ({DAILY_KPIS_SQL}) USING (ingestion_date)
"""

KPI_CARDS_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS card_order,
       unnest(['Total Jobs Analyzed', 'Unique Companies', 'Avg Min Experience', 'Most Common Role',
               'Most Common Location', '% Remote Friendly']) AS caption,
       unnest([coalesce(shown, 'N/A') FOR shown IN [total_jobs::VARCHAR, unique_companies::VARCHAR,
               avg_min_exp || ' Years', common_role, common_location, remote_percentage || '%']]) AS shown_value,
       latest_ingestion_date
FROM ({LATEST_KPIS_SQL})
"""

TOP_ITEMS_SQL = f"""
WITH {SNAPSHOT_CTE}, {_chart_items_cte("snapshot")}
SELECT {_TAB_SQL} AS tab, chart_path,
       (row_number() OVER (PARTITION BY chart_path ORDER BY count(*) DESC, item))::INT AS item_rank,
       item, count(*) AS frequency
FROM items JOIN chart_catalogue USING (chart_path)
GROUP BY chart_group, chart_path, top_n, item QUALIFY item_rank <= top_n
"""

CHART_LAYOUT_SQL = f"""
WITH {SNAPSHOT_CTE}, {_chart_items_cte("snapshot")}
SELECT chart_path, {_TAB_SQL} AS tab, 'db-tab-' || replace(lower(tab), ' ', '-') AS tab_id,
       'Top ' || top_n || ' ' || array_to_string(
           [upper(word[1]) || word[2:] FOR word IN regexp_split_to_array(string_split(chart_path, '.')[-1], '[_ ]')],
           ' ') AS title,
       coalesce(found, 0) AS item_count,
       CASE WHEN chart_path NOT IN {(*STAGING_COLUMNS, *(leaf.path for leaf in LEAVES))} THEN 'unknown_path'
            WHEN item_count = 0 THEN 'no_data' ELSE 'ok' END AS state
FROM chart_catalogue LEFT JOIN (SELECT chart_path, count(*) AS found FROM items GROUP BY 1) USING (chart_path)
"""

BAR_SERIES_SQL = f"""
SELECT chart_path, tab_id, title,
       list(item ORDER BY item_rank DESC) AS items, list(frequency ORDER BY item_rank DESC) AS frequencies
FROM ({TOP_ITEMS_SQL}) JOIN ({CHART_LAYOUT_SQL}) USING (chart_path) GROUP BY 1, 2, 3
"""

WEEKLY_RANK_CHANGES_SQL = f"""
WITH pairs AS (SELECT * FROM staged_postings JOIN posting_labels USING (job_id)), {_chart_items_cte("pairs")},
counts AS (SELECT {WEEK_START_SQL} AS week_start, chart_path, item, count(DISTINCT job_id) AS postings
           FROM items GROUP BY ALL),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start, chart_path ORDER BY postings DESC, item))::INT AS place
    FROM counts JOIN chart_catalogue USING (chart_path))
SELECT a.week_start, a.chart_path, a.place AS item_rank, a.item, a.postings, b.place AS previous_rank
FROM ranked a LEFT JOIN ranked b ON b.week_start = a.week_start - 7 AND b.chart_path = a.chart_path AND b.item = a.item
WHERE a.place <= a.top_n
"""

POSTING_LIST_SQL = f"""
WITH {SNAPSHOT_CTE}
SELECT *, company_name || ' - ' || location AS subtitle, '/jobs/' || job_id AS route
FROM (SELECT job_id, coalesce(job_title, 'N/A') AS job_title, coalesce(company_name, 'N/A') AS company_name,
             coalesce(location, 'N/A') AS location FROM snapshot)
"""

POSTING_DETAILS_SQL = f"""
WITH {SNAPSHOT_CTE},
sheets AS (
    SELECT job_id, source_file, MAP {{
        'Company': company_name, 'Role': job_summary.role_title, 'Seniority': job_summary.role_seniority,
        'Employment Type': employment_type, 'Experience Level': experience_level, 'Workplace': workplace_type,
        'Locations': {_join_list_sql("locations")},
        'Visa Sponsorship': CASE job_summary.visa_sponsorship WHEN true THEN 'Yes' WHEN false THEN 'No' END,
        'Company Type': company_information.company_type,
        'Company Values': {_join_list_sql("company_values_keywords")},
        'Experience Min (Yrs)': required_qualifications.experience_years_min::VARCHAR,
        'Experience Max (Yrs)': required_qualifications.experience_years_max::VARCHAR,
        'Education': required_qualifications.education_requirements,
        'Key Tech Platforms': {_join_list_sql("cloud_platforms")},
        'Key Languages': {_join_list_sql("general_purpose")},
        'Key Databases': {_join_list_sql("database_technologies")},
        'Methodologies': {_join_list_sql("methodologies_practices")},
        'Soft Skills': {_join_list_sql("soft_skills_keywords")},
        'Preferred Skills': {_join_list_sql("skills_keywords")}}} AS sheet
    FROM snapshot),
lines AS (
    SELECT job_id, source_file, unnest(range(1, 20))::INT AS field_order, unnest(map_keys(sheet)) AS label,
           unnest(map_values(sheet)) AS shown_value
    FROM sheets)
SELECT job_id, source_file,
       CASE WHEN field_order <= 8 THEN 'Job Overview' WHEN field_order <= 10 THEN 'Company Details'
            ELSE 'Qualifications Summary' END AS section,
       field_order, label, shown_value
FROM lines WHERE {has_text_sql("shown_value")}
"""

RESOLVED_ROUTES_SQL = f"""
WITH asked AS (
    SELECT request_id, CASE WHEN starts_with(pathname, '/jobs/') THEN nullif(split_part(pathname, '/', 3), '') END
               AS job_id
    FROM detail_requests),
candidates AS (
    SELECT job_id, coalesce(job_title, 'Job Details') AS job_title, coalesce(company_name, 'N/A') AS company_name,
           coalesce(location, 'N/A') AS location,
           coalesce(job_description, 'No description available.') AS job_description, job_link
    FROM staged_postings WHERE ingestion_date = {LATEST_DATE_SQL} AND job_id IN {LABELLED_IDS_SQL}
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY source_file) = 1)
SELECT request_id, job_id,
       CASE WHEN job_id IS NULL THEN 'no_id' WHEN job_title IS NULL THEN 'not_found' ELSE 'found' END AS status,
       job_title, company_name, location, job_description, job_link
FROM asked LEFT JOIN candidates USING (job_id)
"""
