"""SQL fragments shared by the DuckDB reference queries.

The queries read views named after a dataset's tables. They define the expected results and favour
readability over performance. The tests compare each job's output with its reference query.
"""

from collections.abc import Iterable

from jobsift.schemas import SKILL_LISTS, Leaf

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_sql(expr: str) -> str:
    return f"lower({trim_sql(expr)})"


def has_text_sql(expr: str) -> str:
    return f"coalesce(NOT regexp_full_match({expr}, '{WHITESPACE_PATTERN}*'), false)"


def nullify_placeholders_sql(expr: str) -> str:
    return f"nullif(nullif(nullif({expr}, ''), 'none'), 'nan')"


def normalise_category_sql(expr: str) -> str:
    return f"coalesce({nullify_placeholders_sql(normalise_sql(expr))}, 'unknown')"


def is_strict_json_sql(expr: str) -> str:
    """Build a JSON validity check that rejects trailing commas, NaN and Infinity, which DuckDB's parser accepts."""
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def union_all_sql(queries: Iterable[str]) -> str:
    return "\n    UNION ALL ".join(queries)


def label_items(leaves: Iterable[Leaf]) -> str:
    """Build the label_items CTE, with one (job_id, field, item) row per non-null value of the leaf fields."""
    items_sql = union_all_sql(
        f"SELECT job_id, '{leaf.name}' AS field, {f'unnest({leaf.path})' if leaf.is_list else leaf.path} AS item "
        "FROM posting_labels"
        for leaf in leaves
    )
    return f"label_items AS (SELECT * FROM ({items_sql}) WHERE item IS NOT NULL)"


LATEST_DATE_SQL = "(SELECT max(ingestion_date) FROM staged_postings)"
LABELLED_IDS_SQL = "(SELECT job_id FROM posting_labels WHERE job_id IS NOT NULL)"
LABELLED_POSTING_COUNT_SQL = "(SELECT count(DISTINCT job_id) FROM posting_labels)"
WEEK_START_SQL = "date_trunc('week', ingestion_date)::DATE"
COUNTRY_SQL = normalise_category_sql("string_split(location, ',')[-1]")

CURRENT_ROWS_CTE = """current_rows AS (
    SELECT *, min(ingestion_date) OVER (PARTITION BY job_id) AS first_seen FROM staged_postings
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY ingestion_date DESC, source_file DESC) = 1)"""

SNAPSHOT_CTE = f"""snapshot AS (
    SELECT * FROM staged_postings JOIN posting_labels USING (job_id) WHERE ingestion_date = {LATEST_DATE_SQL})"""

SKILL_TERMS_CTE = f"""{label_items(SKILL_LISTS)},
skill_terms AS (
    SELECT job_id, field, {normalise_sql("item")} AS term FROM label_items WHERE job_id IS NOT NULL AND {has_text_sql("item")})"""

SKILLS_CTE = f"""{SKILL_TERMS_CTE},
skills AS (SELECT DISTINCT job_id, term AS skill FROM skill_terms)"""

LANDED_CTE = r"""landed AS (
    SELECT *, try_cast(regexp_extract(landing_path, '(?:^|/)postings_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet$', 1)
                       AS DATE) AS ingestion_date
    FROM landed_records)"""
