"""Dashboard views: the posting list, posting details and route resolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from jobsift.functions.names import build_detail_route, parse_route_id
from jobsift.functions.text import has_text, remove_blank_items
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import labelled, get_latest_date_rows
from jobsift.plans.dashboard.snapshot import snapshot
from jobsift.schemas import BOOLEAN, LEAF_BY_NAME
from jobsift.sources.dataset import read_tables

NOT_AVAILABLE = "N/A"

# Detail page sections, each mapping a caption to its source posting column or label leaf field.
DETAIL_SECTIONS = {
    "Job Overview": {
        "Company": "company_name",
        "Role": "role_title",
        "Seniority": "role_seniority",
        "Employment Type": "employment_type",
        "Experience Level": "experience_level",
        "Workplace": "workplace_type",
        "Locations": "locations",
        "Visa Sponsorship": "visa_sponsorship",
    },
    "Company Details": {
        "Company Type": "company_type",
        "Company Values": "company_values_keywords",
    },
    "Qualifications Summary": {
        "Experience Min (Yrs)": "experience_years_min",
        "Experience Max (Yrs)": "experience_years_max",
        "Education": "education_requirements",
        "Key Tech Platforms": "cloud_platforms",
        "Key Languages": "general_purpose",
        "Key Databases": "database_technologies",
        "Methodologies": "methodologies_practices",
        "Soft Skills": "soft_skills_keywords",
        "Preferred Skills": "skills_keywords",
    },
}
# Defaults for null values in the detail page header.
HEADER_DEFAULTS = {
    "job_title": "Job Details",
    "company_name": NOT_AVAILABLE,
    "location": NOT_AVAILABLE,
    "job_description": "No description available.",
}


def build_posting_list(snapshot_df: DataFrame) -> DataFrame:
    """Return one list entry per snapshot row, with its detail route and a placeholder for null text."""
    display_columns = ["job_title", "company_name", "location"]
    return snapshot_df.fillna(NOT_AVAILABLE, display_columns).select(
        "job_id",
        *display_columns,
        concat_ws(" - ", "company_name", "location").alias("subtitle"),
        build_detail_route("job_id").alias("route"),
    )


def job_list_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list view of the dataset's labelled postings from the latest ingestion date."""
    return build_posting_list(
        snapshot(*read_tables(spark, data_dir, "staged_postings", "posting_labels"))
    )


def _format_display_value(source: str) -> Column:
    field = LEAF_BY_NAME.get(source)
    if field is None:
        return col(source)
    value = col(field.path)
    if field.is_list:
        return array_join(remove_blank_items(value), "; ")
    return (
        when(value, "Yes").when(~value, "No")
        if field.data_type == BOOLEAN
        else value.cast("string")
    )


def build_posting_details(snapshot_df: DataFrame) -> DataFrame:
    """Unpivot each snapshot row into one row per non-blank detail field."""
    field_specs = [
        (section, *field)
        for section, fields in DETAIL_SECTIONS.items()
        for field in fields.items()
    ]
    sections, captions, sources = map(list, zip(*field_specs, strict=True))
    display_values = posexplode(array(*map(_format_display_value, sources))).alias(
        "line", "shown_value"
    )
    return (
        snapshot_df.select("job_id", "source_file", display_values)
        .filter(has_text("shown_value"))
        .select(
            "job_id",
            "source_file",
            get(lit(sections), "line").alias("section"),
            (col("line") + 1).alias("field_order"),
            get(lit(captions), "line").alias("label"),
            "shown_value",
        )
    )


def job_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail view of the dataset's labelled postings from the latest ingestion date."""
    return build_posting_details(
        snapshot(*read_tables(spark, data_dir, "staged_postings", "posting_labels"))
    )


def resolve_routes(
    requests_df: DataFrame, staged_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Join each request to its posting's header and description; mark unmatched ones 'no_id' or 'not_found'."""
    header_columns = [*HEADER_DEFAULTS, "job_link"]
    deduplicated_df = (
        get_latest_date_rows(staged_df)
        .groupBy("job_id")
        .agg(F.min(struct("source_file", *header_columns)).alias("page"))
    )
    pages_df = (
        labelled(deduplicated_df, labels_df)
        .select("job_id", "page.*")
        .fillna(HEADER_DEFAULTS)
    )
    parsed_requests_df = requests_df.select(
        "request_id", parse_route_id("pathname").alias("job_id")
    )
    status = (
        when(col("job_id").isNull(), "no_id")
        .when(col("source_file").isNull(), "not_found")
        .otherwise("found")
    )
    return lookup(parsed_requests_df, pages_df, "job_id", "left").select(
        "request_id", "job_id", status.alias("status"), *header_columns
    )


def job_detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the dashboard route of each detail request in the dataset."""
    return resolve_routes(
        *read_tables(
            spark, data_dir, "detail_requests", "staged_postings", "posting_labels"
        )
    )
