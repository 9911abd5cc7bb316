"""Scraping quality reports: page validity, selector hit rates, job ID checks and funnel drop-off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    length,
    lit,
    map_from_arrays,
    replace,
    struct,
    when,
)

from jobsift.functions.names import card_id, link_id, link_id_rule
from jobsift.functions.numbers import total
from jobsift.operators.html import Selector, extract_fields
from jobsift.operators.parallel import lookup, repartition_if_small
from jobsift.operators.postings import get_posting_ids
from jobsift.plans.ingest.parsing import read_selectors, skip_reason
from jobsift.sources.dataset import read_table, read_tables


def count_pages_by_status(pages: DataFrame) -> DataFrame:
    """Count saved files per scrape run by status: valid, truncated, empty, not HTML or other file type."""
    has_closing_tag = col("html").contains("</html>") | col("html").rlike("(?i)</html>")
    invalid_reason = replace(skip_reason(), lit("unreadable"), lit("empty"))
    status = coalesce(
        invalid_reason, when(has_closing_tag, "valid").otherwise("cut_short")
    )
    counts = pages.groupBy("run_at", status.alias("verdict")).agg(
        count("*").alias("files"),
        total(length("html")).alias("html_chars"),
        F.min("source_file").alias("first_file"),
    )
    return counts.withColumn(
        "run_share", col("files") / F.sum("files").over(Window.partitionBy("run_at"))
    )


def page_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the dataset's saved files are valid pages, and why the others are invalid."""
    return count_pages_by_status(read_table(spark, data_dir, "job_pages"))


def compute_hit_rates(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Compute the selector hit rate on parseable pages per run and field, and its change from the previous run."""
    parseable = pages.filter(skip_reason().isNull()).select("run_at", "html")
    fields = [selector.field for selector in selectors]
    hits = array(
        *(count_if(array_contains("matched", field)) for field in fields)
    ).cast("array<bigint>")
    run_counts = (
        extract_fields(parseable, selectors)
        .groupBy("run_at")
        .agg(count("*").alias("pages"), hits.alias("hits"))
    )
    hits_by_field = map_from_arrays(lit(fields).cast("array<string>"), "hits")
    field_counts = run_counts.select(
        "run_at", "pages", explode(hits_by_field).alias("field", "hits")
    )
    rate = col("hits") / col("pages")
    change = rate - lag(rate).over(Window.partitionBy("field").orderBy("run_at"))
    return field_counts.select(
        "run_at",
        "field",
        "pages",
        "hits",
        rate.alias("hit_rate"),
        change.alias("rate_change"),
    )


def selector_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's selector hit rates per run to detect layout changes on the job board."""
    pages, selectors = read_tables(spark, data_dir, "job_pages", "page_selectors")
    return compute_hit_rates(
        repartition_if_small(pages, "page_id"), read_selectors(selectors)
    )


def audit_links(staged: DataFrame) -> DataFrame:
    """Count rows, distinct IDs and stale captures (file name ID differs from link ID) per date and link rule."""
    ids = staged.select(
        "ingestion_date",
        link_id_rule("job_link").alias("id_rule"),
        link_id("job_link").alias("link_id"),
        card_id("source_file").alias("card_id"),
    )
    return ids.groupBy("ingestion_date", "id_rule").agg(
        count("*").alias("row_count"),
        count_distinct("link_id").alias("link_ids"),
        count_if(col("link_id") != col("card_id")).alias("stale_rows"),
    )


def link_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules extract the job IDs from the dataset's staged links."""
    return audit_links(read_table(spark, data_dir, "staged_postings"))


def compute_scrape_funnel(
    sightings: DataFrame, staged: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count funnel stages per day and search: sightings, distinct cards, staged that day, and also labelled."""
    search_keys = ["seen_date", "keywords", "search_location"]
    sightings = sightings.withColumn("seen_date", col("seen_at").cast("date"))
    search_counts = sightings.groupBy(search_keys).agg(
        count_distinct("search_id").alias("searches")
    )
    cards = sightings.groupBy(*search_keys, "job_id").agg(
        count_distinct("sighting_id").alias("sightings")
    )
    posting_status = (
        staged.select("job_id", col("ingestion_date").alias("seen_date"))
        .distinct()
        .join(
            get_posting_ids(labels).withColumn("has_label", lit(True)), "job_id", "left"
        )
        .fillna({"has_label": False})
    )
    stage_counts = (
        lookup(cards, posting_status, ["job_id", "seen_date"], "left")
        .groupBy(search_keys)
        .agg(
            F.sum("sightings").alias("sightings"),
            count_if(col("job_id") != "").alias("cards"),
            count_if(col("has_label").isNotNull() & (col("job_id") != "")).alias(
                "staged"
            ),
            count_if(col("has_label") & (col("job_id") != "")).alias("labelled"),
        )
    )
    return search_counts.join(stage_counts, search_keys)


def scrape_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's search funnel, from cards seen to postings staged and labelled."""
    return compute_scrape_funnel(
        *read_tables(
            spark, data_dir, "card_sightings", "staged_postings", "posting_labels"
        )
    )


def compute_scroll_pass_yields(sightings: DataFrame) -> DataFrame:
    """Count passes, cards shown, new cards and passes with no new cards for each scroll pass number.

    The scraper scrolls each result page a fixed number of times; passes that rarely add a card can be skipped.
    """
    pass_keys = ["search_id", "page_num", "scroll_pass"]
    has_id = col("job_id") != ""
    card_counts = sightings.groupBy(pass_keys).agg(
        count_distinct(when(has_id, col("job_id"))).alias("cards")
    )
    earliest = F.min(struct("seen_at", "sighting_id", "page_num", "scroll_pass")).alias(
        "first"
    )
    first_seen = (
        sightings.filter(has_id)
        .groupBy("search_id", "job_id")
        .agg(earliest)
        .select("search_id", "first.*")
    )
    passes = card_counts.join(
        first_seen.groupBy(pass_keys).agg(count("*").alias("new_cards")),
        pass_keys,
        "left",
    )
    return passes.groupBy("scroll_pass").agg(
        count("*").alias("passes"),
        total("cards").alias("cards_shown"),
        total("new_cards").alias("new_cards"),
        count_if(col("new_cards").isNull()).alias("barren_passes"),
    )


def scroll_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of new cards per scroll pass in the dataset's searches."""
    return compute_scroll_pass_yields(read_table(spark, data_dir, "card_sightings"))
