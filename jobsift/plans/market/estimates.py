"""Approximate aggregations that use small, mergeable sketches to avoid a full-table shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    sequence,
)
from pyspark.sql.types import BinaryType

from jobsift.functions.dates import week_start
from jobsift.functions.numbers import total
from jobsift.functions.postings import LONG_DESCRIPTION_CHARS
from jobsift.functions.text import folded, has_text
from jobsift.operators.skills import explode_label_leaves
from jobsift.schemas import BIGINT, DATE, LEAF_BY_NAME, struct
from jobsift.sources.dataset import read_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import new_scratch_path

# 2^14 registers give distinct counts a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14
# Keeps the error in a keyword's count below 0.1 percent of the total entries for its field.
KEYWORD_COUNTERS = 4096
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
FREE_TEXT_LISTS = (
    "company_values_keywords",
    "soft_skills_keywords",
    "skills_keywords",
    "other_benefits_keywords",
    "key_responsibilities",
    "other_tools",
)
DAILY_SUMMARIES = TableLayout(
    struct(
        ingestion_date=DATE,
        day_rows=BIGINT,
        postings=BinaryType(),
        companies=BinaryType(),
    ),
    description="HyperLogLog sketches of each day's postings and employers",
)


def store_daily_summaries(staged: DataFrame, table_path: str) -> DataFrame:
    """Upsert summaries by ingestion date and return the full table. `staged` must contain complete days."""

    def build_sketch(column: str) -> Column:
        # hll_sketch_agg ignores empty strings, so add a prefix to count them like any other value.
        return hll_sketch_agg(concat(lit("="), column), SKETCH_BITS)

    table = Table(staged.sparkSession, table_path, DAILY_SUMMARIES).open()
    new_summaries = staged.groupBy("ingestion_date").agg(
        count("*").alias("day_rows"),
        build_sketch("job_id").alias("postings"),
        build_sketch("company_name").alias("companies"),
    )
    return table.replace(
        new_summaries.unionByName(
            table.read().join(new_summaries, "ingestion_date", "left_anti")
        )
    )


def _merge_sketches() -> list[Column]:
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name))
        for name in ("postings", "companies")
    }
    return [
        total("day_rows").alias("window_rows"),
        *(expr.alias(f"approx_{name}") for name, expr in estimates.items()),
    ]


def estimate_reach_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the row count and estimated distinct postings and employers for an inclusive date range."""
    return summaries.filter(col("ingestion_date").between(start_date, end_date)).agg(
        *_merge_sketches()
    )


def estimate_trailing_reach(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Count rows and estimate distinct postings and employers for the trailing window ending on each summary date."""
    window_ends = sequence(
        "ingestion_date", date_add("ingestion_date", window_days - 1)
    )
    windows = summaries.withColumn("ingestion_date", explode(window_ends))
    return (
        windows.join(summaries, "ingestion_date", "left_semi")
        .groupBy("ingestion_date")
        .agg(*_merge_sketches())
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and employers over the trailing four weeks for each day in the dataset."""
    staged = read_table(spark, data_dir, "staged_postings")
    return estimate_trailing_reach(
        store_daily_summaries(staged, new_scratch_path(spark, "daily-summaries"))
    )


def find_frequent_keywords(labels: DataFrame) -> DataFrame:
    """Find frequent keywords per free-text list field: all with at least 1% of its entries and none below 0.5%."""
    entries = explode_label_leaves(
        labels, [LEAF_BY_NAME[name] for name in FREE_TEXT_LISTS]
    ).filter(has_text("item"))
    top_k_by_field = (
        entries.withColumn("keyword", folded("item"))
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k(keyword, 200, {KEYWORD_COUNTERS})").alias("top"),
            count("*").alias("field_total"),
        )
    )
    keywords = top_k_by_field.select(
        "field", inline("top").alias("keyword", "approx_count"), "field_total"
    )
    return keywords.filter(col("approx_count") >= 0.0075 * col("field_total"))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent keywords in the long-tailed list fields of the dataset's labels."""
    return find_frequent_keywords(read_table(spark, data_dir, "posting_labels"))


def summarise_description_lengths(staged: DataFrame) -> DataFrame:
    """Return the description count, over-limit count, maximum length and approximate length quantiles per week."""
    lengths = staged.filter(has_text("job_description")).select(
        week_start("ingestion_date").alias("week_start"),
        length("job_description").cast("bigint").alias("chars"),
    )
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "chars", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return lengths.groupBy("week_start").agg(
        count("*").alias("descriptions"),
        count_if(col("chars") > LONG_DESCRIPTION_CHARS).alias("over_limit"),
        F.max("chars").alias("max_chars"),
        *(
            quantiles[index].alias(f"p{percent}_chars")
            for index, percent in enumerate(percents)
        ),
    )


def approx_description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of the dataset's description lengths, for context window sizing and cost planning."""
    return summarise_description_lengths(read_table(spark, data_dir, "staged_postings"))
