"""Dashboard tables that are updated incrementally as postings reach staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions.numbers import total
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import filter_labels_by_postings, count_rows_per_posting
from jobsift.operators.ranking import top_n_per_group
from jobsift.operators.skills import count_postings_by, join_skills
from jobsift.schemas import BIGINT, DATE, INT, STAGING_KEY, TEXT, struct
from jobsift.sources.dataset import read_table, stream_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import new_scratch_path
from jobsift.streaming.runner import (
    deduplicate_stream,
    merge_batch,
    merge_into_partitions,
    start,
    start_stateful,
)

DAILY_DEMAND = TableLayout(
    struct(ingestion_date=DATE, skill=TEXT, postings=BIGINT),
    partition_by="ingestion_date",
)
COMPANY_COUNTS = TableLayout(
    struct(ingestion_date=DATE, company_name=TEXT, frequency=BIGINT)
)
COMPANY_CHART = TableLayout(
    struct(
        item_rank=INT,
        ingestion_date=DATE,
        company_name=TEXT,
        frequency=BIGINT,
        total_jobs=BIGINT,
    )
)


class DailySkillDemand:
    """Maintains the number of distinct postings per date and skill in the `counts` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.counts = Table(spark, f"{folder}/counts", DAILY_DEMAND).open()

    def start(
        self,
        stream_df: DataFrame,
        labels_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of staged rows. Each (posting, date) pair is counted once, when first seen."""
        group_cols = ["ingestion_date", "skill"]
        postings_sum = F.sum("postings").alias("postings")

        def update_counts(batch_df: DataFrame, batch_id: int) -> None:
            delta_df = count_postings_by(
                join_skills(batch_df, filter_labels_by_postings(batch_df, labels_df)),
                *group_cols,
            )
            merge_into_partitions(
                self.counts,
                batch_id,
                delta_df,
                lambda df: df.groupBy(group_cols).agg(postings_sum),
            )

        return start_stateful(
            deduplicate_stream(stream_df.select(*STAGING_KEY)),
            update_counts,
            self.folder,
            trigger_interval,
        )


def stream_skill_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's staged postings as a stream, and return the daily demand for each skill."""
    demand = DailySkillDemand(spark, new_scratch_path(spark, "demand-stream"))
    labels_df = read_table(spark, data_dir, "posting_labels")
    demand.start(
        stream_table(spark, data_dir, "staged_postings"), labels_df
    ).awaitTermination()
    return demand.counts.read()


class TopCompanies:
    """Publishes the top companies for the latest date to the `chart` table after every micro-batch.

    Only that date's counts are kept: a newer date resets them, and rows with older dates are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 15):
        self.folder = str(folder)
        self.chart = Table(spark, f"{folder}/chart", COMPANY_CHART).open()
        self._counts = Table(spark, f"{folder}/counts", COMPANY_COUNTS).open()
        self._top_n = top_n

    def start(
        self,
        stream_df: DataFrame,
        labels_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query on a stream of staged rows."""

        def refresh_chart(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = merge_batch(
                self._counts,
                batch_id,
                lambda prev_df: self._added(prev_df, batch_df, labels_df),
            )
            self.chart.replace(self._ranked(counts_df))

        return start(
            stream_df.select(*STAGING_KEY, "company_name"),
            refresh_chart,
            self.folder,
            trigger_interval,
        )

    @staticmethod
    def _added(
        counts_df: DataFrame, batch_df: DataFrame, labels_df: DataFrame
    ) -> DataFrame:
        dates_df = counts_df.select("ingestion_date").union(
            batch_df.select("ingestion_date")
        )
        is_latest_date = col("ingestion_date") == lit(
            dates_df.agg(F.max("ingestion_date")).first()[0]
        )
        latest_df = batch_df.filter(is_latest_date)
        weighted_df = lookup(
            latest_df,
            count_rows_per_posting(
                filter_labels_by_postings(latest_df, labels_df), "frequency"
            ),
            "job_id",
            "left",
        )
        return (
            counts_df.filter(is_latest_date)
            .unionByName(weighted_df.drop("job_id"))
            .groupBy("ingestion_date", "company_name")
            .agg(total("frequency").alias("frequency"))
        )

    def _ranked(self, counts_df: DataFrame) -> DataFrame:
        eligible_df = counts_df.filter(
            col("company_name").isNotNull() & (col("frequency") > 0)
        )
        top_df = top_n_per_group(
            eligible_df,
            ["ingestion_date"],
            [desc("frequency"), "company_name"],
            self._top_n,
            "item_rank",
        )
        return top_df.withColumn(
            "total_jobs", counts_df.agg(F.sum("frequency")).scalar()
        )


def stream_latest_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's staged postings as a stream, and return the last published top companies chart."""
    companies = TopCompanies(spark, new_scratch_path(spark, "company-stream"))
    labels_df = read_table(spark, data_dir, "posting_labels")
    companies.start(
        stream_table(spark, data_dir, "staged_postings"), labels_df
    ).awaitTermination()
    return companies.chart.read()
