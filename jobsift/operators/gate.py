"""Key validation and deduplication of landed records before they are loaded into the staging table.

Input rows have a landing_path, the record columns and their file's ingestion_date. If a file may have been
delivered more than once, they also have a `delivery` column that identifies each copy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from jobsift.operators.parallel import lookup, filter_by_keys
from jobsift.schemas import STAGING_KEY
from jobsift.sources.table import Table

_KEY_COLUMNS = list(STAGING_KEY)


def rejection_reason() -> Column:
    """Return 'no_date' or 'no_job_id' for a record with an incomplete staging key, otherwise null."""
    return when(col("ingestion_date").isNull(), "no_date").when(
        col("job_id").isNull(), "no_job_id"
    )


def filter_valid_keys(records: DataFrame) -> DataFrame:
    """Return records that have both a job_id and an ingestion_date."""
    return records.filter(col("job_id").isNotNull() & col("ingestion_date").isNotNull())


def filter_missing_keys(records: DataFrame) -> DataFrame:
    """Return records with a null job_id or ingestion_date, adding the rejection `reason`."""
    is_missing_key = col("job_id").isNull() | col("ingestion_date").isNull()
    return records.filter(is_missing_key).withColumn("reason", rejection_reason())


def exclude_staged(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return records whose key is not yet in staging, keeping duplicates within the input."""
    return lookup(
        records, staged.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_anti"
    )


def exclude_quarantined(quarantine: Table, records: DataFrame, key: str) -> DataFrame:
    """Drop records that are already quarantined. Only quarantined rows with a matching key are compared."""
    if not quarantine.has_appended():
        return records
    row_struct = struct(*quarantine.layout.schema.names).alias("row")
    quarantined = (
        filter_by_keys(quarantine.read(), records.select(key).distinct(), key)
        .select(row_struct)
        .distinct()
    )
    return lookup(records.select(row_struct), quarantined, "row", "left_anti").select(
        "row.*"
    )


def _get_source_columns(records: DataFrame) -> list[str]:
    return [name for name in ("landing_path", "delivery") if name in records.columns]


def get_first_source_per_key(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the first source, ordered by landing_path and then delivery, of each key not yet in staging.

    Loading each key only from that source gives the same result as loading the files sequentially, in one pass.
    """
    first_source = F.min(struct(*_get_source_columns(records))).alias("first")
    return exclude_staged(
        filter_valid_keys(records)
        .groupBy(_KEY_COLUMNS)
        .agg(first_source)
        .select(*_KEY_COLUMNS, "first.*"),
        staged,
    )


def filter_by_source(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return records that come from the source selected for their key, keeping duplicates."""
    return lookup(
        records, sources, [*_KEY_COLUMNS, *_get_source_columns(records)], "left_semi"
    )
