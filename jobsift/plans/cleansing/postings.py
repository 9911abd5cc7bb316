"""Build the analytics-ready postings table and parse structured values from job board text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from jobsift.functions.dates import posted_date
from jobsift.functions.postings import extract_experience_phrase, parse_experience_years
from jobsift.functions.text import folded, normalise_text
from jobsift.operators.postings import get_latest_texts
from jobsift.schemas import BIGINT, DATE, STAGING_KEY, TEXT, struct
from jobsift.sources.dataset import read_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import materialise, new_scratch_path

CLEANED_COLUMNS = (
    "job_title",
    "company_name",
    "location",
    "employment_type",
    "workplace_type",
    "job_description",
)
CLEAN_POSTINGS = TableLayout(
    struct(
        job_id=TEXT,
        ingestion_date=DATE,
        **dict.fromkeys(CLEANED_COLUMNS, TEXT),
        merged_rows=BIGINT,
    ),
    partition_by="ingestion_date",
    required=STAGING_KEY,
    description="One row per posting and day, with normalised text",
    prearranged=True,
)
SKEWED_KEY_THRESHOLD = 10_000


def require_unique_key(rows: DataFrame, key: Sequence[str] = STAGING_KEY) -> None:
    """Raise ValueError if the key columns do not uniquely identify each row."""
    duplicate = rows.groupBy(*key).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"The key is not unique, for example: {duplicate}")


def deduplicate_postings(staged: DataFrame) -> DataFrame:
    """Keep the row with the greatest source_file per posting and date, with the input row count as `merged_rows`.

    Text is shuffled once, range-partitioned by date and ID for both deduplication and the date-partitioned write.
    Skewed keys too large for one task are detected from the key columns alone, and only their rows are pre-aggregated.
    """
    key = ["ingestion_date", "job_id"]
    value_cols = ["source_file", *CLEANED_COLUMNS]

    def merge_duplicates(rows: DataFrame) -> DataFrame:
        aggregations = F.max(F.struct(*value_cols)).alias("last"), F.sum(
            "merged_rows"
        ).alias("merged_rows")
        return (
            rows.groupBy(key).agg(*aggregations).select(*key, "last.*", "merged_rows")
        )

    rows = staged.select(*key, *value_cols, lit(1).alias("merged_rows"))
    skewed_keys = (
        staged.groupBy(key)
        .count()
        .filter(col("count") > SKEWED_KEY_THRESHOLD)
        .select(key)
    )
    if not skewed_keys.isEmpty():
        skewed_keys = materialise(skewed_keys, "crowded-keys")
        rows = rows.join(skewed_keys, key, "left_anti").union(
            merge_duplicates(rows.join(skewed_keys, key, "left_semi"))
        )
    return merge_duplicates(rows.repartitionByRange(*key))


def cleanse(staged: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the clean table with one normalised row per key, publishing only if key validation passes."""
    cleaned = deduplicate_postings(staged).withColumns(
        {name: normalise_text(name) for name in CLEANED_COLUMNS}
    )
    return Table(staged.sparkSession, table_path, CLEAN_POSTINGS).replace(
        cleaned, check=require_unique_key
    )


def cleanse_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the dataset's staged postings."""
    return cleanse(
        read_table(spark, data_dir, "staged_postings"),
        new_scratch_path(spark, "clean-postings"),
    )


def infer_posted_dates(staged: DataFrame) -> DataFrame:
    """Infer each posting's date as the earliest of its parsed relative and absolute dates."""
    info = folded("reposted_info")
    parsed_dates = staged.select(
        "job_id", info.alias("info"), posted_date(info, "ingestion_date").alias("day")
    )
    return parsed_dates.groupBy("job_id").agg(
        F.min("day").alias("posted_date"),
        count("day").alias("dated_rows"),
        (count("*") - count("day")).alias("undated_rows"),
        (count_if(col("info").startswith("reposted")) > 0).alias("reposted"),
    )


def standardise_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single posted date for each posting in the dataset."""
    return infer_posted_dates(read_table(spark, data_dir, "staged_postings"))


def extract_required_years(descriptions: DataFrame) -> DataFrame:
    """Extract the required years of experience and the phrase kind for each (job_id, job_description) row."""
    phrases = descriptions.select(
        "job_id", extract_experience_phrase("job_description").alias("phrase")
    )
    return phrases.withColumns(parse_experience_years(col("phrase"))).drop("phrase")


def experience_years_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the required years of experience from the latest description of each posting in the dataset."""
    return extract_required_years(
        get_latest_texts(
            read_table(spark, data_dir, "staged_postings"), "job_description"
        )
    )
