"""Post-load pipeline: cleanse and validate postings and labels, then rebuild the charts and training set."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from jobsift.operators.parallel import disable_broadcast, run_concurrently
from jobsift.operators.postings import last_seen
from jobsift.plans.cleansing.labels import one_label_per_posting
from jobsift.plans.cleansing.postings import cleanse, require_unique_key
from jobsift.plans.dashboard.charts import ResolvedCharts, resolve_charts, get_top_items
from jobsift.plans.learning.training_set import TrainingSet, write_examples
from jobsift.plans.vocabulary.labels import refresh_standard_labels
from jobsift.schemas import STAGING_KEY
from jobsift.sources.dataset import read_tables
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import materialise


@dataclass(frozen=True)
class RefreshResult:
    """The published chart table and training set, and any catalogue paths missing from the clean tables."""

    charts: DataFrame
    training_set: TrainingSet
    unknown_paths: list[str]


def get_training_folder(warehouse: Warehouse, version: int | None = None) -> str:
    """Return the training set directory for a chart table version, defaulting to the current version."""
    return f"{warehouse.root}/training_sets/v{version or warehouse.clean_charts.version():08d}"


def _cleanse_labels(warehouse: Warehouse, vocabulary: DataFrame) -> DataFrame:
    labels = one_label_per_posting(refresh_standard_labels(warehouse, vocabulary))
    return warehouse.clean_labels.replace(
        labels, check=partial(require_unique_key, key=["job_id"])
    )


def _count_examples_per_item(
    examples: DataFrame, postings: DataFrame, labels: DataFrame, charts: ResolvedCharts
) -> DataFrame:
    """Count training examples per chart_path and item. All three DataFrames must have one row per posting."""
    example_ids = disable_broadcast(
        materialise(examples.select("job_id"), "example-ids")
    )
    postings, labels = (
        df.join(example_ids, "job_id", "left_semi") for df in (postings, labels)
    )
    items = charts.posting_items(postings).union(charts.label_items(labels))
    return charts.with_paths(
        items.groupBy("list_no", "item").agg(count("*").alias("examples"))
    )


def refresh_warehouse(
    warehouse: Warehouse, vocabulary: DataFrame, catalogue: DataFrame
) -> RefreshResult:
    """Overwrite the clean tables, then rebuild the latest day's charts and the training set from them.

    A null or duplicate key in a clean table fails the run before any downstream step. The examples are written under
    the chart table's next version, so both are published atomically and an interrupted run keeps the previous pair.
    """
    postings, labels = run_concurrently(
        warehouse.spark,
        lambda: cleanse(warehouse.staging.read(), f"{warehouse.root}/clean_postings"),
        lambda: _cleanse_labels(warehouse, vocabulary),
    )
    latest_postings = postings.join(last_seen(postings), list(STAGING_KEY), "left_semi")
    training_folder = get_training_folder(
        warehouse, (warehouse.clean_charts.version() or 0) + 1
    )
    training_set = write_examples(
        latest_postings.select("job_id", "job_description"), labels, training_folder
    )

    charts = resolve_charts(catalogue, postings.columns)
    example_counts = _count_examples_per_item(
        training_set.examples, latest_postings, labels, charts
    )
    top_items = get_top_items(
        disable_broadcast(postings), disable_broadcast(labels), catalogue, charts
    )
    items = top_items.join(
        disable_broadcast(example_counts), ["chart_path", "item"], "left"
    )
    return RefreshResult(
        warehouse.clean_charts.replace(items.fillna({"examples": 0})),
        training_set,
        charts.unknown,
    )


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the dataset, rebuild its charts and training set, and return each chart item with its example count."""
    warehouse = Warehouse.on_top_of(
        spark, data_dir, "staged_postings", "posting_labels"
    )
    return refresh_warehouse(
        warehouse, *read_tables(spark, data_dir, "label_vocabulary", "chart_catalogue")
    ).charts
