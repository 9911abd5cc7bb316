"""Skill demand reports: overall, weekly and regional demand, trends and co-occurrence.

A posting's skills are the distinct normalised items across all skill lists in all of its labels.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    datediff,
    lit,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from jobsift.functions.dates import week_start
from jobsift.functions.numbers import exact, safe_divide
from jobsift.functions.postings import country
from jobsift.operators.itemsets import find_frequent_pairs, frequent_sets
from jobsift.operators.postings import (
    current_rows,
    labelled,
    latest_ingestion_date,
    get_posting_ids,
    row_count,
)
from jobsift.operators.ranking import rank_by_count
from jobsift.operators.skills import (
    posting_skills,
    count_postings_by,
    count_skills_by_group,
    join_skills,
)
from jobsift.sources.dataset import read_table, read_tables

# Minimum sample size for a meaningful result on a skill or skill combination.
MIN_POSTINGS = 5


def compute_demand_shares(labels: DataFrame) -> DataFrame:
    """Return each skill's posting count, share of all labelled postings and rank."""
    counts = rank_by_count(
        count_postings_by(posting_skills(labels), "skill"), "postings", "demand_rank"
    )
    share = col("postings") / row_count(get_posting_ids(labels))
    return counts.select(
        "skill", "postings", share.alias("demand_share"), "demand_rank"
    )


def skill_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dataset's skills by the share of postings that request them."""
    return compute_demand_shares(read_table(spark, data_dir, "posting_labels"))


def compute_weekly_demand(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the active posting count, demand share and previous week's count per week and skill."""
    active_postings = labelled(
        staged.select(
            "job_id", week_start("ingestion_date").alias("week_start")
        ).distinct(),
        labels,
    )
    previous_week = (
        Window.partitionBy("skill")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return count_skills_by_group(active_postings, labels, "week_start").select(
        "week_start",
        "skill",
        "postings",
        col("group_postings").alias("week_postings"),
        (col("postings") / col("group_postings")).alias("demand_share"),
        zeroifnull(F.sum("postings").over(previous_week)).alias("previous_postings"),
    )


def skill_demand_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly demand for every skill in the dataset."""
    return compute_weekly_demand(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def compute_regional_demand(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the posting count, demand share and lift over the overall share per country and skill."""
    posting_countries = labelled(current_rows(staged, "location"), labels).select(
        "job_id", country("location").alias("country")
    )
    share = col("postings") / col("group_postings")
    overall_share = F.sum("postings").over(Window.partitionBy("skill")) / row_count(
        posting_countries
    )
    return count_skills_by_group(posting_countries, labels, "country").select(
        "country",
        "skill",
        "postings",
        col("group_postings").alias("country_postings"),
        share.alias("demand_share"),
        (share / overall_share).alias("lift"),
    )


def skill_demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand for each skill across the countries in the dataset."""
    return compute_regional_demand(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def compute_skill_trends(
    staged: DataFrame,
    labels: DataFrame,
    recent_days: int = 28,
    min_ratio: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Classify each skill's trend by comparing its share of recent and earlier postings, split by first-seen date.

    Shares are compared by integer cross-multiplication, so a ratio of exactly `min_ratio` meets the threshold.
    """
    first_seen = labelled(
        staged.groupBy("job_id").agg(F.min("ingestion_date").alias("first_seen")),
        labels,
    )
    postings = first_seen.withColumn(
        "recent", datediff(latest_ingestion_date(staged), "first_seen") < recent_days
    )
    period_aggs = (
        count_if("recent").alias("recent_postings"),
        count_if(~col("recent")).alias("earlier_postings"),
    )
    counts = join_skills(postings, labels).groupBy("skill").agg(*period_aggs)
    counts = counts.withColumn("all", postings.agg(struct(*period_aggs)).scalar())

    recent_count = col("recent_postings")
    earlier_count = col("earlier_postings")
    recent_total = col("all.recent_postings")
    earlier_total = col("all.earlier_postings")
    recent_scaled = exact(recent_count) * earlier_total
    earlier_scaled = exact(earlier_count) * recent_total
    trend = (
        when(
            (recent_count + earlier_count < MIN_POSTINGS)
            | (recent_total == 0)
            | (earlier_total == 0),
            "unclear",
        )
        .when(
            recent_scaled * min_ratio.denominator
            >= earlier_scaled * min_ratio.numerator,
            "rising",
        )
        .when(
            earlier_scaled * min_ratio.denominator
            >= recent_scaled * min_ratio.numerator,
            "fading",
        )
        .otherwise("steady")
    )
    shares = {
        "recent_share": safe_divide(recent_count, recent_total),
        "earlier_share": safe_divide(earlier_count, earlier_total),
    }
    return counts.withColumns({**shares, "trend": trend}).drop("all")


def emerging_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skill's demand trend over the last four weeks of the dataset."""
    return compute_skill_trends(
        *read_tables(spark, data_dir, "staged_postings", "posting_labels")
    )


def compute_skill_pair_lift(
    labels: DataFrame, min_postings: int = MIN_POSTINGS
) -> DataFrame:
    """Return the skill pairs that co-occur in at least `min_postings` postings, with their lift."""
    expected_count = (
        col("postings_a") / row_count(get_posting_ids(labels)) * col("postings_b")
    )
    return find_frequent_pairs(posting_skills(labels), min_postings).withColumn(
        "lift", col("both_postings") / expected_count
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skill pairs that frequently co-occur in the dataset's postings."""
    return compute_skill_pair_lift(read_table(spark, data_dir, "posting_labels"))


def find_frequent_skill_sets(
    labels: DataFrame, min_support: Fraction = Fraction(1, 100), max_size: int = 4
) -> DataFrame:
    """Find itemsets of two to `max_size` skills that occur in at least `min_support` of all labelled postings."""
    total_postings = get_posting_ids(labels).count()
    itemsets = frequent_sets(
        posting_skills(labels),
        max(MIN_POSTINGS, ceil(total_postings * min_support)),
        max_size,
    )
    return itemsets.select(
        array_join("bundle", " | ").alias("bundle"),
        size("bundle").alias("bundle_size"),
        "postings",
        safe_divide("postings", lit(total_postings)).alias("support"),
    )


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the technology stacks commonly requested by employers in the dataset."""
    return find_frequent_skill_sets(read_table(spark, data_dir, "posting_labels"))
