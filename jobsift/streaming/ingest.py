"""Streaming jobs that parse pages, load landing files and label postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    input_file_name,
    length,
    lit,
    regexp_replace,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from jobsift.functions.names import LANDING_PREFIX, LANDING_SUFFIX, base_name
from jobsift.functions.text import has_text
from jobsift.operators.gate import (
    get_first_source_per_key,
    exclude_staged,
    exclude_quarantined,
    filter_by_source,
)
from jobsift.operators.html import Selector
from jobsift.operators.parallel import filter_by_keys, run_concurrently
from jobsift.operators.postings import (
    current_rows,
    get_posting_ids,
    count_rows_per_posting,
    find_unlabelled_in_batch,
)
from jobsift.operators.skills import leaf
from jobsift.plans.ingest.loading import quarantine_invalid_records
from jobsift.plans.ingest.parsing import parse_pages, read_selectors, skip_reason
from jobsift.plans.labelling.job import (
    LOADED,
    SKIPPED,
    label_in_batches,
    recover_interrupted_runs,
)
from jobsift.plans.labelling.labellers import Labeller, ReplayLabeller
from jobsift.schemas import (
    BIGINT,
    DATE,
    RECORD_SCHEMA,
    STAGING_KEY,
    TEXT,
    merge_structs,
    struct,
)
from jobsift.sources.dataset import read_table, stream_table
from jobsift.sources.filesystem import decode_path, literal_path
from jobsift.sources.landing import LandedTable, group_files_by_layout, read_file_groups
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.warehouse import Warehouse
from jobsift.sources.workspace import materialise, new_scratch_path
from jobsift.streaming.runner import batch_token, read_batch_file_list, start

_PAGE = struct(page_id=BIGINT, scrape_date=DATE)
PARSED_RECORDS = TableLayout(
    merge_structs(_PAGE, RECORD_SCHEMA), partition_by="scrape_date"
)
UNPARSED_PAGES = TableLayout(
    merge_structs(_PAGE, struct(source_file=TEXT, reason=TEXT))
)
KEY_LINEAGE = TableLayout(
    struct(job_id=TEXT, ingestion_date=DATE, landing_path=TEXT, delivery=TEXT)
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _build_page_columns(uri_col: str, modified_col: str, html: Column) -> list[Column]:
    file_name = decode_path(base_name(uri_col))
    saved_at = convert_timezone(
        None, lit("UTC"), col(modified_col).cast("timestamp_ntz")
    )
    return [
        xxhash64(file_name).alias("page_id"),
        saved_at.alias("run_at"),
        file_name.alias("source_file"),
        html.alias("html"),
    ]


def watch_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream scraped files from a folder as pages with their `uri`, timestamped by modification time.

    Files whose names start with '_' or '.' are treated as still being written and are ignored.
    """
    files = spark.readStream.load(
        literal_path(folder), "binaryFile", _BINARY_FILE_SCHEMA
    )
    page_columns = _build_page_columns(
        "uri", "modificationTime", try_validate_utf8(col("content").cast("string"))
    )
    return files.withColumn("uri", col("_metadata.file_path")).select(
        *page_columns, "uri"
    )


class PageParser:
    """Parses a page stream into `records`, partitioned by scrape date. Unparsed pages are logged in `skipped`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.records = Table(spark, f"{folder}/records", PARSED_RECORDS).open()
        self.skipped = Table(spark, f"{folder}/skipped", UNPARSED_PAGES).open()

    def start(
        self, pages: DataFrame, selectors: Sequence[Selector], every: str | None = None
    ) -> StreamingQuery:
        """Start parsing a stream of page_id, run_at, source_file and html, or the output of `watch_page_folder`."""
        scrape_date = col("run_at").cast("date").alias("scrape_date")

        def parse_batch(batch_df: DataFrame, batch_id: int) -> None:
            parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
            if batch_df.rdd.getNumPartitions() < parallelism:
                batch_df = batch_df.repartition(parallelism, "page_id")
            parsed = parse_pages(batch_df, selectors).persist()
            skipped = parsed.filter(col("reason").isNotNull()).select(
                UNPARSED_PAGES.schema.names
            )
            if "uri" in pages.columns:
                # Spark includes zero-byte files in a batch but emits no rows for them.
                files = read_batch_file_list(
                    batch_df.sparkSession, self.folder, batch_id
                )
                empty_pages = files.select(
                    _build_page_columns("uri", "modified", lit(""))
                ).join(parsed, "page_id", "left_anti")
                skipped = skipped.union(
                    empty_pages.select(
                        "page_id", scrape_date, "source_file", skip_reason()
                    )
                )
            try:
                self.records.append(
                    parsed.filter(col("reason").isNull()), batch_token(batch_id)
                )
                self.skipped.append(skipped, batch_token(batch_id))
            finally:
                parsed.unpersist()

        return start(
            pages.select("page_id", scrape_date, "source_file", "html"),
            parse_batch,
            self.folder,
            every,
        )

    def outcomes(self) -> DataFrame:
        """Return the status of every page processed so far, with the main fields of parsed pages."""
        parsed = self.records.read().select(
            "page_id",
            "scrape_date",
            when(col("job_id").isNull(), "no_id").otherwise("parsed").alias("status"),
            "job_id",
            "job_title",
            "company_name",
            "location",
            length("job_description").cast("bigint").alias("description_chars"),
        )
        status = (
            when(col("reason") == "other_file", "other_file")
            .otherwise("not_html")
            .alias("status")
        )
        skipped = self.skipped.read().select("page_id", "scrape_date", status)
        return parsed.unionByName(skipped, allowMissingColumns=True)


def stream_parse_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dataset's pages as a stream and return the outcome for each page."""
    parser = PageParser(spark, new_scratch_path(spark, "page-stream"))
    selectors = read_selectors(read_table(spark, data_dir, "page_selectors"))
    parser.start(
        stream_table(spark, data_dir, "job_pages"), selectors
    ).awaitTermination()
    return parser.outcomes()


def watch_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing_path of each new file in a folder and its subfolders.

    Part files in a folder named like a landing file are treated as a single file. Move such a folder in
    atomically, as the parse job does, so that all its parts arrive in the same batch.
    """
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{LANDING_SUFFIX}",
        "ignoreMissingFiles": True,
    }
    files = spark.readStream.load(
        literal_path(folder), "binaryFile", _BINARY_FILE_SCHEMA, **options
    )
    return files.select(
        regexp_replace("path", rf"(?<=\Q{LANDING_SUFFIX}\E)/part-[^/]*\z", "").alias(
            "landing_path"
        )
    )


class FileLoader:
    """Incrementally loads new keys from landing files into staging and records their lineage in `suppliers`."""

    def __init__(self, warehouse: Warehouse, prefix: str = LANDING_PREFIX):
        self.folder = f"{warehouse.root}/streams/file_load"
        self.suppliers = Table(
            warehouse.spark, f"{self.folder}/suppliers", KEY_LINEAGE
        ).open()
        self._warehouse = warehouse
        self._prefix = prefix

    def start(self, landed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start loading a stream of records with their landing_path, or the output of `watch_landing_folder`.

        All records of a landing file must arrive in a single input file of the stream. If they also appear
        in another input file, that counts as a second delivery.
        """
        if landed.columns == ["landing_path"]:
            return start(
                landed,
                lambda paths, batch_id: self._load(self._read(paths), batch_id),
                self.folder,
                every,
            )
        return start(
            landed.withColumn("delivery", input_file_name()),
            self._load,
            self.folder,
            every,
        )

    def _read(self, paths: DataFrame) -> DataFrame:
        """Read records from files of any layout and quarantine the paths of non-Parquet files."""
        spark = self._warehouse.spark
        quarantine = self._warehouse.rejected_records.open()
        groups = group_files_by_layout(
            spark, sorted(path for (path,) in paths.distinct().collect())
        )
        if invalid_paths := [
            path for layout in groups if not layout.schema for path in groups[layout]
        ]:
            invalid_df = paths.filter(
                col("landing_path").isin(invalid_paths)
            ).distinct()
            rejected = invalid_df.withColumn("reason", lit("not_parquet")).to(
                quarantine.layout.schema
            )
            quarantine.append(exclude_quarantined(quarantine, rejected, "landing_path"))
        records = read_file_groups(
            spark, {layout: groups[layout] for layout in groups if layout.schema}
        )
        return records.withColumnRenamed("file_path", "landing_path").withColumn(
            "delivery", lit("")
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        landing_zone = LandedTable(batch_df, self._prefix)
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine_invalid_records(
                landing_zone.records(), self._warehouse.rejected_records
            ),
            lambda: self._append_new_keys(landing_zone, batch_token(batch_id)),
        )

    def _append_new_keys(self, landing_zone: LandedTable, token: str) -> None:
        records = landing_zone.records()
        staging = self._warehouse.staging.open(create=False)
        staged = staging.read(landing_zone.dates())
        if self.suppliers.has_appended(token):
            # Replayed batch: its keys were recorded before the restart and may already be in staging.
            lineage = exclude_staged(self.suppliers.appended(token), staged)
        else:
            lineage = self.suppliers.append(
                get_first_source_per_key(records, staged), token
            )
        staging.append(filter_by_source(records, lineage))

    def added_keys(self) -> DataFrame:
        """Return every key added by the stream, with its source file and staging row count."""
        lineage = self.suppliers.read().drop("delivery")
        dates = [
            day for (day,) in lineage.select("ingestion_date").distinct().collect()
        ]
        row_counts = count_rows_per_posting(
            self._warehouse.staging.read(dates), "row_count", "ingestion_date"
        )
        return lineage.join(row_counts, list(STAGING_KEY))


def stream_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's landing files as a stream on top of its staged postings and return the added keys."""
    loader = FileLoader(Warehouse.on_top_of(spark, data_dir, "staged_postings"))
    loader.start(stream_table(spark, data_dir, "landed_records")).awaitTermination()
    return loader.added_keys()


def start_labelling(
    warehouse: Warehouse,
    arrivals: DataFrame,
    labeller: Labeller,
    every: str | None = None,
) -> StreamingQuery:
    """Label a stream of staged postings. Each is sent to the labeller once, when it first has a description.

    Rate limiting and batch size are left to the labeller: `RemoteLabeller` sets both, and replaying recorded
    replies needs neither.
    """

    def label_batch(batch_df: DataFrame, _: int) -> None:
        attempts = warehouse.label_attempts.read().filter(col("status") != SKIPPED)
        processed_ids = (
            warehouse.labels.read().select("job_id").union(attempts.select("job_id"))
        )
        with_description = batch_df.filter(has_text("job_description"))
        new_ids = find_unlabelled_in_batch(
            materialise(get_posting_ids(with_description), "arrived-ids"), processed_ids
        )
        label_in_batches(
            warehouse,
            labeller,
            current_rows(
                filter_by_keys(with_description, new_ids, "job_id"), "job_description"
            ),
        )

    recover_interrupted_runs(warehouse)
    postings = arrivals.select(*STAGING_KEY, "source_file", "job_description")
    return start(postings, label_batch, f"{warehouse.root}/streams/labelling", every)


def stream_label_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the dataset's postings as a stream using its recorded replies and return each posting's outcome."""
    warehouse = Warehouse.on_top_of(spark, data_dir, "posting_labels")
    labeller = ReplayLabeller(read_table(spark, data_dir, "label_replies"))
    start_labelling(
        warehouse, stream_table(spark, data_dir, "staged_postings"), labeller
    ).awaitTermination()
    label_columns = (
        when(col("status") == LOADED, leaf(name)).alias(name)
        for name in ("role_title", "role_seniority")
    )
    return warehouse.label_attempts.read().select("job_id", "status", *label_columns)
