"""The warehouse: the tables maintained by the daily jobs, under one root folder."""

from pyspark.sql import DataFrame, SparkSession

from jobsift.schemas import (
    BIGINT,
    INT,
    LABEL_SCHEMA,
    LABEL_TEMPLATE,
    RECORD_SCHEMA,
    STAGING_KEY,
    STAGING_SCHEMA,
    TEXT,
    TIMESTAMP,
    merge_structs,
    struct,
)
from jobsift.sources.dataset import read_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import new_scratch_path

STAGING = TableLayout(
    STAGING_SCHEMA,
    partition_by="ingestion_date",
    cluster_by="job_id",
    required=STAGING_KEY,
    description="One row per saved page of a posting and day",
)
LABELS = TableLayout(
    LABEL_SCHEMA, description="What the model extracted from each posting's description"
)
LABEL_ATTEMPTS = TableLayout(
    merge_structs(
        struct(job_id=TEXT, status=TEXT, raw_head=TEXT, error=TEXT), LABEL_TEMPLATE
    ),
    description="The outcome for every posting that was up for labelling",
)
LABEL_BACKLOG = TableLayout(
    struct(job_id=TEXT, job_description=TEXT, wave=BIGINT),
    partition_by="wave",
    description="The postings that a run sends to a paid model, cut into waves",
)
MODEL_ANSWERS = TableLayout(
    struct(description_sha256=TEXT, asked_for=TEXT, answer=TEXT),
    cluster_by="description_sha256",
    required=("description_sha256", "answer"),
    description="The model's unchanged answer to each description that it was asked about",
)
STANDARD_LABELS = TableLayout(
    LABEL_SCHEMA,
    description="The labels with every controlled value under its standard name",
)
CLEAN_LABELS = TableLayout(
    LABEL_SCHEMA,
    required=("job_id",),
    description="Each posting's standard labels merged into one",
)
CLEAN_CHARTS = TableLayout(
    struct(
        tab=TEXT,
        chart_path=TEXT,
        item_rank=INT,
        item=TEXT,
        frequency=BIGINT,
        examples=BIGINT,
    ),
    description="The charts of the clean tables, with the number of training examples that have each item",
)
SNAPSHOT = TableLayout(
    merge_structs(STAGING_SCHEMA, LABEL_TEMPLATE),
    description="The newest day's labelled postings",
)
SKIPPED_PAGES = TableLayout(
    struct(run_at=TIMESTAMP, source_file=TEXT, reason=TEXT),
    description="Saved files that are no pages",
)
REJECTED_RECORDS = TableLayout(
    merge_structs(struct(landing_path=TEXT, reason=TEXT), RECORD_SCHEMA),
    description="Records without id or date",
)
FAILED_LABELS = TableLayout(
    struct(job_id=TEXT, reason=TEXT, raw_head=TEXT, error=TEXT),
    description="Answers that gave no label",
)
RUN_LOG = TableLayout(
    struct(
        run_at=TIMESTAMP,
        pages=BIGINT,
        records=BIGINT,
        appended=BIGINT,
        labelled=BIGINT,
        total_jobs=BIGINT,
        unique_companies=BIGINT,
    ),
    description="One row per finished run of the daily chain",
)


class Warehouse:
    """Handles to the tables under `root`. Nothing is created until a job writes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staged_postings: DataFrame | None = None,
        posting_labels: DataFrame | None = None,
    ):
        """Optionally seed the staging and label tables with existing rows, which are read in place."""
        self.spark = spark
        self.root = str(root)
        self.landing_folder = f"{root}/landing"
        self.staging = Table(spark, f"{root}/staging", STAGING, staged_postings)
        self.labels = Table(spark, f"{root}/labels", LABELS, posting_labels)
        self.label_attempts = Table(spark, f"{root}/label_attempts", LABEL_ATTEMPTS)
        self.label_backlog = Table(spark, f"{root}/label_backlog", LABEL_BACKLOG)
        self.model_answers = Table(spark, f"{root}/model_answers", MODEL_ANSWERS)
        self.standard_labels = Table(spark, f"{root}/standard_labels", STANDARD_LABELS)
        self.clean_labels = Table(spark, f"{root}/clean_labels", CLEAN_LABELS)
        self.clean_charts = Table(spark, f"{root}/clean_charts", CLEAN_CHARTS)
        self.snapshot = Table(spark, f"{root}/snapshot", SNAPSHOT)
        self.run_log = Table(spark, f"{root}/run_log", RUN_LOG)
        self.skipped_pages = Table(spark, f"{root}/quarantine/pages", SKIPPED_PAGES)
        self.rejected_records = Table(
            spark, f"{root}/quarantine/records", REJECTED_RECORDS
        )
        self.failed_labels = Table(spark, f"{root}/quarantine/labels", FAILED_LABELS)

    @classmethod
    def on_top_of(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Create a scratch warehouse seeded with the named dataset tables, without modifying them."""
        seed_tables = {
            table_name: read_table(spark, data_dir, table_name)
            for table_name in table_names
        }
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), **seed_tables)
        warehouse.staging.open()
        warehouse.labels.open()
        return warehouse
