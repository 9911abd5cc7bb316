"""Streaming jobs that monitor scraper activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, pmod
from pyspark.sql.streaming import StreamingQuery

from jobsift.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP, merge_structs, struct
from jobsift.sources.dataset import stream_table
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import new_scratch_path
from jobsift.streaming.runner import (
    deduplicate_stream,
    merge_into_partitions,
    start_stateful,
)

_CARD_KEY = ("search_id", "job_id")
_SIGHTING_COLUMNS = ("seen_at", "sighting_id", "page_num", "scroll_pass")
_HOURLY_KEY = ("hour_start", "search_location")

# Partition by blocks of consecutive search ids so that a batch of recent searches touches few partitions.
SEARCHES_PER_BLOCK, SEARCH_BLOCKS = 1024, 4096

FIRST_SIGHTINGS = TableLayout(
    merge_structs(
        struct(
            search_id=BIGINT,
            job_id=TEXT,
            sighting_id=BIGINT,
            seen_at=TIMESTAMP,
            page_num=INT,
            scroll_pass=INT,
        ),
        struct(search_block=BIGINT),
    ),
    partition_by="search_block",
)
HOURLY_PROGRESS = TableLayout(
    struct(
        hour_start=TIMESTAMP,
        search_location=TEXT,
        sightings=BIGINT,
        without_id=BIGINT,
        searches=BIGINT,
        deepest_page=INT,
        day=DATE,
    ),
    partition_by="day",
)


class FirstSightings:
    """Upserts the earliest sighting of each job card per search into the `passed_on` table.

    A late-arriving earlier sighting replaces the stored row. Each batch rewrites only the partitions
    of the searches it changed, regardless of how much history the table holds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.passed_on = Table(
            spark, f"{folder}/first_sightings", FIRST_SIGHTINGS
        ).open()

    def start(self, sightings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start deduplicating a stream of sightings. A card is emitted in the batch with its earliest sighting."""
        timestamped = sightings.filter(col("job_id") != "").withColumn(
            "batch_time", current_timestamp()
        )
        earliest = F.min(F.struct(*_SIGHTING_COLUMNS, "batch_time")).alias("first")
        cards = (
            timestamped.groupBy(*_CARD_KEY).agg(earliest).select(*_CARD_KEY, "first.*")
        )
        updates = cards.filter(col("batch_time") == current_timestamp())
        return start_stateful(updates, self._store, self.folder, every)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_earliest_sightings(cards: DataFrame) -> DataFrame:
            earliest = F.min(F.struct(*_SIGHTING_COLUMNS, "search_block")).alias(
                "first"
            )
            return cards.groupBy(*_CARD_KEY).agg(earliest).select(*_CARD_KEY, "first.*")

        search_block = pmod(expr(f"search_id DIV {SEARCHES_PER_BLOCK}"), SEARCH_BLOCKS)
        updates = batch_df.drop("batch_time").withColumn("search_block", search_block)
        merge_into_partitions(self.passed_on, batch_id, updates, get_earliest_sightings)

    def read(self) -> DataFrame:
        """Return one row per search and card."""
        return self.passed_on.read().drop("search_block")


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's card sightings and return the earliest one per search and card."""
    first_sightings = FirstSightings(spark, new_scratch_path(spark, "sighting-stream"))
    first_sightings.start(
        stream_table(spark, data_dir, "card_sightings")
    ).awaitTermination()
    return first_sightings.read()


class ScrapeProgress:
    """Maintains hourly counts of sightings, cards without an id and searches per location in the `counts` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.counts = Table(spark, f"{folder}/counts", HOURLY_PROGRESS).open()

    def start(self, sightings: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start aggregating a stream of card sightings.

        Each row is expanded into two events: the sighting itself and its search being active in that hour.
        Deduplicating these events lets both distinct counts be computed as incremental sums.
        """
        events_expr = """stack(2,
            true, sighting_id, coalesce(job_id, '') = '', page_num,
            false, search_id, false, CAST(NULL AS int)) AS (is_sighting, id, lacks_id, page_num)"""
        hour_start_expr = "CAST(CAST(seen_at AS date) AS timestamp_ntz) + make_dt_interval(0, hour(seen_at)) AS hour_start"
        new_events = deduplicate_stream(
            sightings.selectExpr(hour_start_expr, "search_location", events_expr)
        )
        return start_stateful(new_events, self._count, self.folder, every)

    def _count(self, events: DataFrame, batch_id: int) -> None:
        is_sighting = col("is_sighting")
        metric_flags = {
            "sightings": is_sighting,
            "without_id": col("lacks_id"),
            "searches": ~is_sighting,
        }
        increments = (
            flag.cast("bigint").alias(name) for name, flag in metric_flags.items()
        )
        updates = events.select(
            *_HOURLY_KEY, *increments, col("page_num").alias("deepest_page")
        )
        aggregations = [
            *(F.sum(name).alias(name) for name in metric_flags),
            F.max("deepest_page").alias("deepest_page"),
        ]

        def aggregate_hourly(counts: DataFrame) -> DataFrame:
            return (
                counts.groupBy(*_HOURLY_KEY)
                .agg(*aggregations)
                .withColumn("day", col("hour_start").cast("date"))
            )

        merge_into_partitions(
            self.counts, batch_id, aggregate_hourly(updates), aggregate_hourly
        )

    def read(self) -> DataFrame:
        """Return one row per hour and location."""
        return self.counts.read().drop("day")


def stream_scrape_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset's card sightings and return the hourly counts."""
    progress = ScrapeProgress(spark, new_scratch_path(spark, "progress-stream"))
    progress.start(stream_table(spark, data_dir, "card_sightings")).awaitTermination()
    return progress.read()
