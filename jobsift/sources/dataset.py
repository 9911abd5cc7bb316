"""Read a dataset: a folder with one Parquet file or folder, `<name>.parquet`, per pipeline stage."""

from pyspark.sql import DataFrame, Row, SparkSession

from jobsift.schemas import (
    BIGINT,
    INT,
    LABEL_SCHEMA,
    RECORD_SCHEMA,
    STAGING_SCHEMA,
    TEXT,
    TIMESTAMP,
    merge_structs,
    struct,
)
from jobsift.sources.filesystem import Entry, FileSystem, literal_path

SCHEMAS = {
    "card_sightings": struct(
        sighting_id=BIGINT,
        search_id=BIGINT,
        seen_at=TIMESTAMP,
        keywords=TEXT,
        search_location=TEXT,
        page_num=INT,
        scroll_pass=INT,
        job_id=TEXT,
    ),
    "job_pages": struct(
        page_id=BIGINT,
        run_at=TIMESTAMP,
        keywords=TEXT,
        search_location=TEXT,
        page_num=INT,
        card_job_id=TEXT,
        source_file=TEXT,
        html=TEXT,
    ),
    "landed_records": merge_structs(
        struct(landing_path=TEXT), RECORD_SCHEMA, struct(experiments=TEXT)
    ),
    "staged_postings": STAGING_SCHEMA,
    "label_replies": struct(
        reply_id=BIGINT, job_id=TEXT, replied_at=TIMESTAMP, raw_json=TEXT
    ),
    "posting_labels": LABEL_SCHEMA,
    "detail_requests": struct(request_id=BIGINT, requested_at=TIMESTAMP, pathname=TEXT),
    "json_files": struct(source_file=TEXT, body=TEXT),
    "label_vocabulary": struct(field=TEXT, alias=TEXT, canonical=TEXT),
    "chart_catalogue": struct(chart_path=TEXT, chart_group=TEXT, top_n=INT),
    "page_selectors": struct(field=TEXT, selector=TEXT, read_as=TEXT),
}

MAX_SETTINGS_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        literal_path(f"{data_dir}/{table_name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several dataset tables, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one dataset table as a file stream, including files added later."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Entry(f"{table_name}.parquet", is_folder=True) in FileSystem(
        spark, str(data_dir)
    ).entries(str(data_dir)):
        return reader.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{literal_path(data_dir)}/{{{table_name}.parquet}}")


def collect_settings_rows(settings_df: DataFrame) -> list[Row]:
    """Collect a small settings table, such as the selectors, to the driver for building a query plan."""
    rows = settings_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"A settings table may have at most {MAX_SETTINGS_ROWS} rows: {settings_df.columns}"
        )
    return rows
