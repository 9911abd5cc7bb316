"""Frequency tables for the dashboard charts. All charts in the catalogue are aggregated in one pass per table."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    date_add,
    desc,
    format_string,
    lit,
    lower,
    sort_array,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from jobsift.functions.dates import week_start
from jobsift.functions.text import capitalise_words
from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.postings import (
    labelled,
    filter_labels_by_postings,
    get_latest_date_rows,
    count_rows_per_posting,
    drop_null_job_ids,
)
from jobsift.operators.ranking import top_n_per_group
from jobsift.operators.skills import (
    as_texts,
    lookup_list_name,
    explode_lists,
    count_postings_by,
)
from jobsift.schemas import LEAVES, STAGING_COLUMNS, Leaf
from jobsift.sources.dataset import read_tables, collect_settings_rows
from jobsift.sources.workspace import materialise

log = logging.getLogger(__name__)

# Tabs for charts outside the general group. The innermost matching struct in the chart's path determines the tab.
TABS = {
    "programming_languages": "Programming Languages",
    "data_architecture_concepts": "Data Architecture Concepts",
    "technical_skills": "Core Technical Skills",
    "required_qualifications": "Other Qualifications",
}
_TABLES = ("staged_postings", "posting_labels", "chart_catalogue")


class ResolvedCharts(NamedTuple):
    """A chart catalogue resolved against the schemas, with its maximum top_n as `depth`.

    Items are grouped by chart index, which is cheaper to shuffle than the chart path.
    """

    columns: list[str]
    leaves: list[Leaf]
    unknown: list[str]
    depth: int

    def posting_items(self, staged: DataFrame, *keep_cols: str) -> DataFrame:
        return explode_lists(
            staged,
            [array(col(name).cast("string")) for name in self.columns],
            *keep_cols,
        )

    def label_items(self, labels: DataFrame, *keep_cols: str) -> DataFrame:
        items = explode_lists(labels, list(map(as_texts, self.leaves)), *keep_cols)
        return items.withColumn("list_no", col("list_no") + len(self.columns))

    def with_paths(self, counts: DataFrame) -> DataFrame:
        chart_path = lookup_list_name(
            [*self.columns, *(field.path for field in self.leaves)]
        )
        return counts.withColumn("chart_path", chart_path).drop("list_no")


def resolve_charts(
    catalogue: DataFrame, posting_columns: Sequence[str] = STAGING_COLUMNS
) -> ResolvedCharts:
    """Resolve each chart path to a posting column or label leaf. Unknown paths are reported and skipped."""
    top_n_by_path = dict(collect_settings_rows(catalogue.select("chart_path", "top_n")))
    columns = [name for name in posting_columns if name in top_n_by_path]
    leaves = [field for field in LEAVES if field.path in top_n_by_path]
    unknown_paths = sorted(
        top_n_by_path.keys() - {*columns, *(field.path for field in leaves)}
    )
    for path in unknown_paths:
        log.warning("Chart %s names neither a posting column nor a label field", path)
    return ResolvedCharts(
        columns, leaves, unknown_paths, max(top_n_by_path.values(), default=0)
    )


def with_chart_layout(catalogue: DataFrame) -> DataFrame:
    """Add each chart's tab, tab_id and title to the catalogue."""
    tab = when(col("chart_group") == "general", "General")
    for section, tab_name in TABS.items():
        tab = tab.when(
            concat(lit("."), "chart_path").contains(f".{section}."), tab_name
        )
    display_name = capitalise_words(
        translate(substring_index("chart_path", ".", -1), "_", " "), lower_rest=False
    )
    return catalogue.withColumn("tab", tab.otherwise("Miscellaneous")).withColumns(
        {
            "tab_id": concat(lit("db-tab-"), translate(lower("tab"), " ", "-")),
            "title": format_string("Top %d %s", "top_n", display_name),
        }
    )


def _get_weighted_items(
    staged: DataFrame, labels: DataFrame, charts: ResolvedCharts
) -> DataFrame:
    """Return the snapshot's items, each weighted by the number of (staged row, label) pairs it represents."""
    latest_postings = get_latest_date_rows(staged)
    weighted_postings = lookup(
        latest_postings,
        count_rows_per_posting(
            filter_labels_by_postings(latest_postings, labels), "weight"
        ),
        "job_id",
    )
    weighted_labels = lookup(
        labels, count_rows_per_posting(latest_postings, "weight"), "job_id"
    )
    return charts.posting_items(weighted_postings, "weight").union(
        charts.label_items(weighted_labels, "weight")
    )


def _filter_top_n(
    counts: DataFrame,
    count_col: str,
    group_cols: list[str],
    catalogue: DataFrame,
    max_top_n: int,
) -> DataFrame:
    ranked = top_n_per_group(
        counts, group_cols, [desc(count_col), "item"], max_top_n, "item_rank"
    )
    return ranked.join(catalogue, "chart_path").filter(col("item_rank") <= col("top_n"))


def get_top_items(
    staged: DataFrame,
    labels: DataFrame,
    catalogue: DataFrame,
    charts: ResolvedCharts | None = None,
) -> DataFrame:
    """Return each chart's most frequent items on the latest date with rank and layout, breaking ties alphabetically."""
    charts = charts or resolve_charts(catalogue)
    items = _get_weighted_items(staged, labels, charts)
    counts = charts.with_paths(
        items.groupBy("list_no", "item").agg(F.sum("weight").alias("frequency"))
    )
    return _filter_top_n(
        counts, "frequency", ["chart_path"], with_chart_layout(catalogue), charts.depth
    )


def dashboard_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every chart's frequency table for the dataset's latest date."""
    items = get_top_items(*read_tables(spark, data_dir, *_TABLES))
    return items.select("tab", "chart_path", "item_rank", "item", "frequency")


def build_bar_series(top_items: DataFrame) -> DataFrame:
    """Aggregate `get_top_items` output into one row per chart, with the longest bar last so it renders on top."""
    bars = sort_array(
        collect_list(struct("item_rank", "item", "frequency")), asc=False
    ).alias("bars")
    charts = top_items.groupBy("chart_path", "tab_id", "title").agg(bars)
    series = {"items": col("bars.item"), "frequencies": col("bars.frequency")}
    return charts.withColumns(series).drop("bars")


def chart_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the horizontal bar series for the dataset's charts."""
    return build_bar_series(get_top_items(*read_tables(spark, data_dir, *_TABLES)))


def layout(staged: DataFrame, labels: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each chart's tab, title, item count and state ('ok', 'no_data' or 'unknown_path')."""
    charts = resolve_charts(catalogue)
    items = _get_weighted_items(staged, labels, charts)
    item_counts = charts.with_paths(
        items.groupBy("list_no").agg(F.sum("weight").alias("items"))
    )
    state = (
        when(col("chart_path").isin(charts.unknown), "unknown_path")
        .when(col("items").isNull(), "no_data")
        .otherwise("ok")
    )
    return (
        with_chart_layout(catalogue)
        .join(item_counts, "chart_path", "left")
        .select(
            "chart_path",
            "tab",
            "tab_id",
            "title",
            zeroifnull("items").alias("item_count"),
            state.alias("state"),
        )
    )


def chart_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layout for the dataset's chart catalogue."""
    return layout(*read_tables(spark, data_dir, *_TABLES))


def _count_weekly_items(
    staged: DataFrame, labels: DataFrame, charts: ResolvedCharts
) -> DataFrame:
    weekly = staged.withColumn("week_start", week_start("ingestion_date"))
    posting_items = labelled(
        charts.posting_items(weekly, "job_id", "week_start").distinct(), labels
    )
    label_items = disable_broadcast(
        charts.label_items(drop_null_job_ids(labels), "job_id").distinct()
    )
    items = label_items.join(
        weekly.select("job_id", "week_start").distinct(), "job_id"
    ).unionByName(posting_items)
    return charts.with_paths(count_postings_by(items, "week_start", "list_no", "item"))


def compute_weekly_rank_changes(
    staged: DataFrame, labels: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each chart's weekly top items by distinct postings, with the prior week's rank even if outside the top N.

    The previous rank is computed by counting higher-ranked items, which avoids sorting a chart's long tail.
    """
    charts = resolve_charts(catalogue)
    group_cols = ["week_start", "chart_path"]
    counts = materialise(
        _count_weekly_items(staged, labels, charts), "weekly-chart-counts"
    )
    top_items = _filter_top_n(counts, "postings", group_cols, catalogue, charts.depth)
    previous_counts = counts.withColumn("week_start", date_add("week_start", 7))
    top_items = top_items.join(
        previous_counts.withColumnRenamed("postings", "had"),
        [*group_cols, "item"],
        "left",
    )
    top_items = materialise(
        top_items.select(*group_cols, "item_rank", "item", "postings", "had"),
        "weekly-leaders",
    )

    comparison_items = previous_counts.withColumnsRenamed(
        {"item": "rival", "postings": "rival_had"}
    )
    ranks_at_or_above = (col("rival_had") > col("had")) | (
        (col("rival_had") == col("had")) & (col("rival") <= col("item"))
    )
    previous_ranks = (
        comparison_items.join(top_items, group_cols)
        .filter(ranks_at_or_above)
        .groupBy(*group_cols, "item_rank")
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_items.drop("had").join(
        previous_ranks, [*group_cols, "item_rank"], "left"
    )


def weekly_chart_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's top items for every week in the dataset, with their rank in the previous week."""
    return compute_weekly_rank_changes(*read_tables(spark, data_dir, *_TABLES))
