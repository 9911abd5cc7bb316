"""Employer reports: hiring profiles, benefits and posting counts by country, workplace and employment type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    lower,
    posexplode_outer,
    transform,
    zeroifnull,
)

from jobsift.functions.numbers import safe_divide, total
from jobsift.functions.postings import country, is_remote
from jobsift.functions.text import (
    normalise_category,
    folded,
    normalise_label,
    null_if_placeholder,
    collapse_whitespace,
    remove_blank_items,
)
from jobsift.operators.postings import (
    current_rows,
    latest_ingestion_date,
    drop_null_job_ids,
)
from jobsift.operators.ranking import most_frequent_value
from jobsift.operators.skills import leaf, join_skill_set
from jobsift.sources.dataset import read_table, read_tables

ALL = "ALL"


def _explode_items_outer(df: DataFrame, array_col: str) -> DataFrame:
    """Outer-explode `array_col` into `item`. `once` flags one output row per input row to avoid double counting."""
    exploded = df.select("*", posexplode_outer(array_col).alias("position", "item"))
    return exploded.withColumn("once", zeroifnull("position") == 0)


def build_hiring_profiles(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return posting counts and the top skill per employer, normalising case and whitespace in company names."""
    postings = current_rows(staged, "company_name", "workplace_type").select(
        "job_id",
        "first_seen",
        null_if_placeholder(lower(collapse_whitespace("company_name"))).alias(
            "company"
        ),
        (col("ingestion_date") == latest_ingestion_date(staged)).alias("is_open"),
        is_remote("workplace_type").alias("is_remote"),
    )
    is_first_item = col("once")
    per_skill = (
        _explode_items_outer(
            join_skill_set(postings.dropna(subset="company"), labels, "left"), "skills"
        )
        .groupBy("company", "item")
        .agg(
            count("item").alias("holders"),
            count_if(is_first_item).alias("postings"),
            count_if(is_first_item & col("is_open")).alias("open_postings"),
            count_if(is_first_item & col("is_remote")).alias("remote_postings"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    return per_skill.groupBy("company").agg(
        *(
            F.sum(name).alias(name)
            for name in ("postings", "open_postings", "remote_postings")
        ),
        F.min("first_seen").alias("first_seen"),
        most_frequent_value(col("item"), col("holders")).alias("top_skill"),
        F.max("holders").alias("top_skill_postings"),
    )


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hiring profile for every employer in the dataset."""
    return build_hiring_profiles(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def summarise_benefits(labels: DataFrame) -> DataFrame:
    """Summarise visa sponsorship, paid leave and the top benefit per company type, using deduplicated labels."""
    offers = (
        drop_null_job_ids(labels)
        .distinct()
        .select(
            normalise_label(leaf("company_type")).alias("company_type"),
            leaf("visa_sponsorship").alias("visa"),
            leaf("paid_time_off_days").cast("double").alias("days_off"),
            array_distinct(
                transform(remove_blank_items(leaf("other_benefits_keywords")), folded)
            ).alias("benefits"),
        )
    )
    is_first_item = col("once")
    sponsors_visa = col("visa")
    count_conditions = {
        "label_rows": is_first_item,
        "visa_yes": is_first_item & sponsors_visa,
        "visa_no": is_first_item & ~sponsors_visa,
        "visa_unstated": is_first_item & sponsors_visa.isNull(),
    }
    per_benefit = (
        _explode_items_outer(offers, "benefits")
        .groupBy("company_type", "item")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count("item").alias("holders"),
            total("days_off", is_first_item).alias("days_off"),
            count_if(is_first_item & col("days_off").isNotNull()).alias(
                "with_days_off"
            ),
        )
    )
    return per_benefit.groupBy("company_type").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        safe_divide(F.sum("days_off"), F.sum("with_days_off")).alias("mean_days_off"),
        most_frequent_value(col("item"), col("holders")).alias("top_benefit"),
        F.max("holders").alias("top_benefit_rows"),
    )


def benefits_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare benefits across the company types in the dataset."""
    return summarise_benefits(read_table(spark, data_dir, "posting_labels"))


def build_market_cube(staged: DataFrame) -> DataFrame:
    """Count current postings and companies by country, workplace and employment type, with 'ALL' for subtotals."""
    dimensions = {
        "country": country("location"),
        "workplace_type": normalise_category("workplace_type"),
        "employment_type": normalise_category("employment_type"),
    }
    postings = current_rows(
        staged, "company_name", "location", "workplace_type", "employment_type"
    )
    # Pre-aggregate by company so the cube has far fewer rows to expand into its eight grouping sets.
    per_company = (
        postings.withColumns(
            {
                **dimensions,
                "is_open": col("ingestion_date") == latest_ingestion_date(staged),
            }
        )
        .groupBy(*dimensions, "company_name")
        .agg(count("*").alias("postings"), count_if("is_open").alias("open_postings"))
    )
    cube = per_company.cube(*dimensions).agg(
        F.sum("postings").alias("postings"),
        count_distinct("company_name").alias("companies"),
        F.sum("open_postings").alias("open_postings"),
    )
    return cube.fillna(ALL, list(dimensions))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dataset's postings and companies for every combination of dashboard filters."""
    return build_market_cube(read_table(spark, data_dir, "staged_postings"))
