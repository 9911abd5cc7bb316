"""Refresh all dashboard tables so that a front end only has to read and render them."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobsift.operators.parallel import run_concurrently
from jobsift.plans.dashboard.charts import build_bar_series, layout, get_top_items
from jobsift.plans.dashboard.figures import build_kpi_cards, compute_latest_kpis
from jobsift.plans.dashboard.snapshot import publish_snapshot
from jobsift.plans.dashboard.views import build_posting_details, build_posting_list
from jobsift.plans.vocabulary.labels import refresh_standard_labels
from jobsift.schemas import LEAF_BY_NAME, SKILL_LISTS
from jobsift.sources.dataset import SCHEMAS
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.warehouse import Warehouse

# The standard charts by group, as (top_n, posting columns and label leaves to count).
STANDARD_CHARTS = {
    "general": (
        15,
        [
            "company_name",
            "role_title",
            "company_type",
            "role_seniority",
            "company_values_keywords",
            "locations",
        ],
    ),
    "skill": (
        10,
        [
            *(field.name for field in SKILL_LISTS),
            "methodologies_practices",
            "soft_skills_keywords",
        ],
    ),
}


def build_standard_catalogue(spark: SparkSession) -> DataFrame:
    """Build a chart catalogue DataFrame from `STANDARD_CHARTS`."""
    charts = [
        {
            "chart_path": LEAF_BY_NAME[name].path if name in LEAF_BY_NAME else name,
            "chart_group": group,
            "top_n": top_n,
        }
        for group, (top_n, names) in STANDARD_CHARTS.items()
        for name in names
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(charts), SCHEMAS["chart_catalogue"]
    )


def publish_dashboard(
    warehouse: Warehouse,
    catalogue: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
) -> dict[str, Table]:
    """Overwrite the snapshot and the tables under `<warehouse>/dashboard`, and return the dashboard tables by name.

    If a vocabulary is given, they are built from the standardised labels, so aliases count under one canonical name.
    """
    spark = warehouse.spark
    staged = warehouse.staging.read()
    labels = (
        warehouse.labels.read()
        if vocabulary is None
        else refresh_standard_labels(warehouse, vocabulary)
    )
    catalogue = build_standard_catalogue(spark) if catalogue is None else catalogue
    snapshot = publish_snapshot(staged, labels, warehouse.snapshot).rows
    outputs = {
        "cards": build_kpi_cards(compute_latest_kpis(staged, labels)),
        "layout": layout(staged, labels, catalogue),
        "charts": build_bar_series(get_top_items(staged, labels, catalogue)),
        "postings": build_posting_list(snapshot),
        "details": build_posting_details(snapshot),
    }

    def get_output_table(name: str) -> Table:
        cluster_col = "job_id" if "job_id" in outputs[name].columns else None
        return Table(
            spark,
            f"{warehouse.root}/dashboard/{name}",
            TableLayout(outputs[name].schema, cluster_by=cluster_col),
        )

    tables = {name: get_output_table(name) for name in outputs}
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in outputs.items())
    )
    return tables
