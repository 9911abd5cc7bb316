"""DuckDB SQL equivalents of the market reports."""

from jobsift.plans.sql import (
    LABELLED_POSTING_COUNT_SQL,
    COUNTRY_SQL,
    CURRENT_ROWS_CTE,
    LABELLED_IDS_SQL,
    LATEST_DATE_SQL,
    SKILLS_CTE,
    WHITESPACE_PATTERN,
    WEEK_START_SQL,
    normalise_category_sql,
    normalise_sql,
    has_text_sql,
    nullify_placeholders_sql,
)


def _normalise_or_unknown_sql(expr: str) -> str:
    return f"coalesce(nullif({normalise_sql(expr)}, ''), 'unknown')"


_ROLES_CTE = f"""roles AS (
    SELECT DISTINCT job_id, {normalise_sql("job_summary.role_title")} AS role, job_summary.role_seniority AS level
    FROM posting_labels WHERE job_id IS NOT NULL AND {has_text_sql("job_summary.role_title")})"""
_DEMAND_CTE = "demand AS (SELECT skill, count(*) AS everywhere FROM skills GROUP BY 1)"

DEMAND_SHARES_SQL = f"""
WITH {SKILLS_CTE}
SELECT skill, count(*) AS postings, count(*) / {LABELLED_POSTING_COUNT_SQL} AS demand_share,
       rank() OVER (ORDER BY count(*) DESC) AS demand_rank
FROM skills GROUP BY skill
"""

WEEKLY_DEMAND_SQL = f"""
WITH {SKILLS_CTE},
active AS (
    SELECT *, count(*) OVER (PARTITION BY week_start) AS week_postings
    FROM (SELECT DISTINCT job_id, {WEEK_START_SQL} AS week_start FROM staged_postings WHERE job_id IN {LABELLED_IDS_SQL})),
counts AS (SELECT week_start, skill, count(*) AS postings, week_postings FROM active JOIN skills USING (job_id)
           GROUP BY ALL)
SELECT a.*, a.postings / a.week_postings AS demand_share, coalesce(b.postings, 0) AS previous_postings
FROM counts a LEFT JOIN counts b ON b.skill = a.skill AND b.week_start = a.week_start - 7
"""

REGIONAL_DEMAND_SQL = f"""
WITH {SKILLS_CTE}, {CURRENT_ROWS_CTE},
located AS (
    SELECT job_id, {COUNTRY_SQL} AS country, count(*) OVER (PARTITION BY country) AS country_postings
    FROM current_rows WHERE job_id IN {LABELLED_IDS_SQL}),
overall AS (SELECT skill, count(*) / (SELECT count(*) FROM located) AS overall_share
            FROM located JOIN skills USING (job_id) GROUP BY 1)
SELECT country, skill, count(*) AS postings, country_postings, count(*) / country_postings AS demand_share,
       demand_share / overall_share AS lift
FROM located JOIN skills USING (job_id) JOIN overall USING (skill)
GROUP BY country, skill, country_postings, overall_share
"""

SKILL_TRENDS_SQL = f"""
WITH {SKILLS_CTE},
postings AS (
    SELECT *, count(*) FILTER (recent) OVER () AS all_recent, count(*) FILTER (NOT recent) OVER () AS all_earlier
    FROM (SELECT job_id, min(ingestion_date) > {LATEST_DATE_SQL} - 28 AS recent FROM staged_postings
          WHERE job_id IN {LABELLED_IDS_SQL} GROUP BY 1))
SELECT skill, count(*) FILTER (recent) AS recent_postings, count(*) FILTER (NOT recent) AS earlier_postings,
       recent_postings / nullif(all_recent, 0) AS recent_share,
       earlier_postings / nullif(all_earlier, 0) AS earlier_share,
       CASE WHEN count(*) < 5 OR recent_share IS NULL OR earlier_share IS NULL THEN 'unclear'
            WHEN 2 * recent_postings * all_earlier >= 3 * earlier_postings * all_recent THEN 'rising'
            WHEN 2 * earlier_postings * all_recent >= 3 * recent_postings * all_earlier THEN 'fading'
            ELSE 'steady' END AS trend
FROM postings JOIN skills USING (job_id) GROUP BY skill, all_recent, all_earlier
"""

SKILL_PAIRS_SQL = f"""
WITH {SKILLS_CTE}, {_DEMAND_CTE}, held AS (SELECT * FROM skills JOIN demand USING (skill))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_postings, a.everywhere AS postings_a,
       b.everywhere AS postings_b, count(*) * {LABELLED_POSTING_COUNT_SQL} / (a.everywhere * b.everywhere) AS lift
FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

FREQUENT_SKILL_SETS_SQL = f"""
WITH RECURSIVE {SKILLS_CTE}, {_DEMAND_CTE},
held AS (SELECT job_id, skill FROM skills JOIN demand USING (skill) WHERE 100 * everywhere >= {LABELLED_POSTING_COUNT_SQL}),
subsets AS (
    SELECT job_id, [skill] AS members FROM held
    UNION ALL
    SELECT job_id, list_append(members, skill) FROM subsets JOIN held USING (job_id)
    WHERE len(members) < 4 AND skill > members[-1])
SELECT array_to_string(members, ' | ') AS bundle, len(members)::INT AS bundle_size, count(*) AS postings,
       count(*) / {LABELLED_POSTING_COUNT_SQL} AS support
FROM subsets WHERE len(members) > 1 GROUP BY members HAVING count(*) >= 5 AND 100 * count(*) >= {LABELLED_POSTING_COUNT_SQL}
"""

TOP_SKILLS_BY_ROLE_SQL = f"""
WITH {SKILLS_CTE}, {_DEMAND_CTE}, {_ROLES_CTE},
members AS (SELECT *, count(*) OVER (PARTITION BY role) AS size FROM (SELECT DISTINCT job_id, role FROM roles))
SELECT role, (row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, skill))::INT AS skill_rank, skill,
       count(*) AS postings, count(*) / size AS role_share, count(*) / size / (everywhere / {LABELLED_POSTING_COUNT_SQL}) AS lift
FROM members JOIN skills USING (job_id) JOIN demand USING (skill) WHERE size >= 5
GROUP BY role, skill, size, everywhere QUALIFY skill_rank <= 10
"""

NEXT_LEVEL_SKILLS_SQL = f"""
WITH {SKILLS_CTE}, {_ROLES_CTE},
steps(from_level, to_level) AS (VALUES ('Junior', 'Mid-Level'), ('Mid-Level', 'Senior'), ('Senior', 'Lead')),
members AS (
    SELECT *, count(*) FILTER (level = from_level) OVER step AS from_size,
           count(*) FILTER (level = to_level) OVER step AS to_size
    FROM roles JOIN steps ON level IN (from_level, to_level) WINDOW step AS (PARTITION BY role, from_level)),
counts AS (
    SELECT role, from_level, to_level, skill, from_size, to_size, count(*) FILTER (level = from_level) AS had,
           count(*) FILTER (level = to_level) AS has, has * from_size - had * to_size AS gain
    FROM members JOIN skills USING (job_id) WHERE from_size >= 3 AND to_size >= 3 GROUP BY 1, 2, 3, 4, 5, 6)
SELECT role, from_level, to_level,
       (row_number() OVER (PARTITION BY role, from_level ORDER BY gain DESC, skill))::INT AS gap_rank, skill,
       had / from_size AS from_share, has / to_size AS to_share
FROM counts WHERE gain > 0 QUALIFY gap_rank <= 5
"""

EXPERIENCE_PERCENTILES_SQL = f"""
WITH asked AS (
    SELECT job_id, {_normalise_or_unknown_sql("job_summary.role_title")} AS role,
           {_normalise_or_unknown_sql("job_summary.role_seniority")} AS seniority,
           min(required_qualifications.experience_years_min) AS least_years
    FROM posting_labels WHERE job_id IS NOT NULL GROUP BY 1, 2, 3 HAVING least_years IS NOT NULL)
SELECT role, seniority, count(*) AS postings, min(least_years) AS min_years, max(least_years) AS max_years,
       avg(least_years) AS mean_years, quantile_cont(least_years, 0.5) AS median_years,
       quantile_cont(least_years, 0.9) AS p90_years
FROM asked GROUP BY 1, 2
"""

HIRING_PROFILES_SQL = f"""
WITH {SKILLS_CTE}, {CURRENT_ROWS_CTE},
named AS (
    SELECT *, {nullify_placeholders_sql(normalise_sql(f"regexp_replace(company_name, '{WHITESPACE_PATTERN}+', ' ', 'g')"))} AS company
    FROM current_rows WHERE company IS NOT NULL),
favourites AS (
    SELECT company, skill, count(*) AS holders FROM named JOIN skills USING (job_id) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, skill) = 1)
SELECT company, count(*) AS postings, count(*) FILTER (ingestion_date = {LATEST_DATE_SQL}) AS open_postings,
       count(*) FILTER (workplace_type ILIKE '%remote%') AS remote_postings, min(first_seen) AS first_seen,
       skill AS top_skill, coalesce(holders, 0) AS top_skill_postings
FROM named LEFT JOIN favourites USING (company) GROUP BY company, skill, holders
"""

OFFERED_BENEFITS_SQL = f"""
WITH offers AS (
    SELECT *, row_number() OVER () AS offer, {_normalise_or_unknown_sql("company_information.company_type")} AS company_type,
           job_summary.visa_sponsorship AS visa
    FROM (SELECT DISTINCT * FROM posting_labels WHERE job_id IS NOT NULL)),
favourites AS (
    SELECT company_type, {normalise_sql("item")} AS benefit, count(DISTINCT offer) AS holders
    FROM (SELECT company_type, offer, unnest(benefits.other_benefits_keywords) AS item FROM offers)
    WHERE {has_text_sql("item")} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY company_type ORDER BY holders DESC, benefit) = 1)
SELECT company_type, count(*) AS label_rows, count(*) FILTER (visa) AS visa_yes, count(*) FILTER (NOT visa) AS visa_no,
       count(*) FILTER (visa IS NULL) AS visa_unstated, avg(benefits.paid_time_off_days) AS mean_days_off,
       benefit AS top_benefit, coalesce(holders, 0) AS top_benefit_rows
FROM offers LEFT JOIN favourites USING (company_type) GROUP BY company_type, benefit, holders
"""

MARKET_CUBE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
postings AS (
    SELECT company_name, ingestion_date = {LATEST_DATE_SQL} AS is_open, {COUNTRY_SQL} AS land,
           {normalise_category_sql("workplace_type")} AS workplace, {normalise_category_sql("employment_type")} AS employment
    FROM current_rows)
SELECT coalesce(land, 'ALL') AS country, coalesce(workplace, 'ALL') AS workplace_type,
       coalesce(employment, 'ALL') AS employment_type, count(*) AS postings,
       count(DISTINCT company_name) AS companies, count(*) FILTER (is_open) AS open_postings
FROM postings GROUP BY CUBE (land, workplace, employment) HAVING count(*) > 0
"""
