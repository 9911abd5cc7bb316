"""DuckDB reference queries for the data quality reports."""

from jobsift.plans.sql import (
    CURRENT_ROWS_CTE,
    LABELLED_IDS_SQL,
    normalise_category_sql,
    has_text_sql,
    union_all_sql,
)
from jobsift.schemas import LEAVES, RECORD_COLUMNS, Leaf


def _leaf_coverage_sql(leaf: Leaf) -> str:
    items = leaf.path if leaf.is_list else f"[{leaf.path}::VARCHAR]"
    return f"""SELECT '{leaf.path}' AS leaf_path, count(*) AS all_rows, count({leaf.path}) AS present,
        count(*) FILTER (len(list_filter({items}, lambda item: {has_text_sql("item")})) > 0) AS filled_rows
        FROM posting_labels"""


def _leaf_agreement_sql(leaf: Leaf) -> str:
    value = (
        f"list_sort(list_distinct(coalesce({leaf.path}, [])))"
        if leaf.is_list
        else f"[{leaf.path}]"
    )
    return f"""SELECT '{leaf.path}' AS leaf_path, count(*) AS postings, count(*) FILTER (variants = 1) AS agreeing
        FROM (SELECT count(DISTINCT {value}) AS variants FROM posting_labels
              WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1)"""


PAGE_STATUS_COUNTS_SQL = r"""
SELECT run_at,
       CASE WHEN NOT regexp_matches(source_file, '\.html?$') THEN 'other_file'
            WHEN coalesce(html, '') = '' THEN 'empty'
            WHEN html NOT ILIKE '%<html%' THEN 'not_html'
            WHEN html NOT ILIKE '%</html>%' THEN 'cut_short' ELSE 'valid' END AS verdict,
       count(*) AS files, coalesce(sum(length(html)), 0)::BIGINT AS html_chars, min(source_file) AS first_file,
       count(*) / sum(count(*)) OVER (PARTITION BY run_at) AS run_share
FROM job_pages GROUP BY 1, 2
"""

LINK_RULES_SQL = r"""
WITH found AS (
    SELECT ingestion_date,
           nullif(regexp_extract(job_link, '/(view|jobs|postings|opportunities)/([0-9]{8,})', 2), '') AS by_folder,
           nullif(regexp_extract(split_part(job_link, '?', 1), '/([0-9]{10,})', 1), '') AS by_slash,
           nullif(regexp_extract(split_part(job_link, '?', 1), '[0-9]{8,}'), '') AS by_digits,
           nullif(regexp_extract(source_file, '_id([0-9]+)\.html$', 1), '') AS card_id,
           coalesce(by_folder, by_slash, by_digits) AS link_id
    FROM staged_postings)
SELECT ingestion_date,
       CASE WHEN by_folder NOTNULL THEN 1 WHEN by_slash NOTNULL THEN 2 WHEN by_digits NOTNULL THEN 3 ELSE 0 END
           AS id_rule,
       count(*) AS row_count, count(DISTINCT link_id) AS link_ids, count(*) FILTER (link_id <> card_id) AS stale_rows
FROM found GROUP BY 1, 2
"""

FUNNEL_SQL = f"""
WITH seen AS (
    SELECT *, nullif(job_id, '') AS card,
           EXISTS (FROM staged_postings s WHERE s.job_id = c.job_id AND s.ingestion_date = c.seen_at::DATE) AS is_staged
    FROM card_sightings c)
SELECT seen_at::DATE AS seen_date, keywords, search_location, count(DISTINCT search_id) AS searches,
       count(DISTINCT sighting_id) AS sightings, count(DISTINCT card) AS cards,
       count(DISTINCT card) FILTER (is_staged) AS staged,
       count(DISTINCT card) FILTER (is_staged AND card IN {LABELLED_IDS_SQL}) AS labelled
FROM seen GROUP BY 1, 2, 3
"""

SCROLL_PASS_YIELDS_SQL = """
WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY search_id, job_id ORDER BY seen_at, sighting_id) = 1 AS is_first
    FROM card_sightings),
passes AS (
    SELECT search_id, page_num, scroll_pass, count(DISTINCT nullif(job_id, '')) AS cards,
           count(*) FILTER (is_first AND job_id <> '') AS fresh
    FROM seen GROUP BY ALL)
SELECT scroll_pass, count(*) AS passes, sum(cards)::BIGINT AS cards_shown, sum(fresh)::BIGINT AS new_cards,
       count(*) FILTER (fresh = 0) AS barren_passes
FROM passes GROUP BY 1
"""

COLUMN_PROFILE_SQL = union_all_sql(
    f"""SELECT ingestion_date, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL) AS null_rows, count({name}) FILTER (NOT {has_text_sql(name)}) AS blank_rows,
        count(*) FILTER ({name} IN ('None', 'nan')) AS null_word_rows, count(DISTINCT {name}) AS distinct_values,
        max(length({name})) AS max_chars
    FROM staged_postings GROUP BY 1""" for name in RECORD_COLUMNS
)

JOIN_CARDINALITY_SQL = """
SELECT job_id, count(ingestion_date) AS staged_rows, count(DISTINCT ingestion_date) AS staged_dates,
       count(*) - count(ingestion_date) AS label_rows,
       CASE WHEN staged_rows = 0 THEN 'orphan_label' WHEN label_rows = 0 THEN 'unlabelled'
            WHEN label_rows > 1 THEN 'repeated_label' ELSE 'ok' END AS status
FROM (SELECT job_id, ingestion_date FROM staged_postings UNION ALL SELECT job_id, NULL FROM posting_labels)
WHERE job_id IS NOT NULL GROUP BY job_id
"""

FIELD_COVERAGE_SQL = f"""
SELECT leaf_path, all_rows - present AS null_rows, present - filled_rows AS empty_rows, filled_rows,
       filled_rows / nullif(all_rows, 0) AS fill_rate
FROM ({union_all_sql(map(_leaf_coverage_sql, LEAVES))})
"""

LABEL_AGREEMENT_SQL = f"""
SELECT *, agreeing / nullif(postings, 0) AS agreement_rate FROM ({union_all_sql(map(_leaf_agreement_sql, LEAVES))})
"""

CROSSCHECK_SQL = f"""
WITH {CURRENT_ROWS_CTE}, pairs AS (SELECT * FROM current_rows JOIN posting_labels USING (job_id)),
statements AS (
    SELECT job_id, 'work_model' AS topic, {normalise_category_sql("workplace_type")} AS board_value,
           {normalise_category_sql("location_and_work_model.remote_status")} AS label_value FROM pairs
    UNION
    SELECT job_id, 'seniority', {normalise_category_sql("experience_level")}, {normalise_category_sql("job_summary.role_seniority")} FROM pairs)
SELECT topic, board_value, label_value, count(*) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, board_value) AS board_share
FROM statements GROUP BY 1, 2, 3
"""
