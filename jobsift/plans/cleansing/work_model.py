"""Standardise the location and work model fields of each label."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    size,
    sort_array,
    transform,
    when,
)

from jobsift.functions.text import (
    capitalise_words,
    collapse_whitespace,
    remove_blank_items,
)
from jobsift.operators.skills import leaf
from jobsift.sources.dataset import read_table

# The allowed values of remote_status and specification_level.
REMOTE_STATUSES = ("Fully Remote", "Remote (Region Specific)", "Hybrid", "Office-based")
SPECIFIED = "Specific Location / Remote Status Identified"
NOT_SPECIFIED = "Not Specified"


def standardise_locations(locations: Column) -> Column:
    """Return the distinct, capitalised location names in alphabetical order. Null input yields an empty array."""
    non_blank = remove_blank_items(coalesce(locations, array()))
    return sort_array(
        array_distinct(
            transform(
                non_blank,
                lambda location: capitalise_words(collapse_whitespace(location)),
            )
        )
    )


def standardise_work_models(labels: DataFrame) -> DataFrame:
    """Standardise each label's locations and remote status, and derive the specification level from them."""
    is_valid_status = leaf("remote_status").isin(*REMOTE_STATUSES)
    level = when((size("locations") > 0) | is_valid_status, SPECIFIED).otherwise(
        NOT_SPECIFIED
    )
    return labels.withColumn(
        "locations", standardise_locations(leaf("locations"))
    ).select(
        "job_id",
        "locations",
        when(is_valid_status, leaf("remote_status"))
        .otherwise(NOT_SPECIFIED)
        .alias("remote_status"),
        level.alias("specification_level"),
        (~level.eqNullSafe(leaf("specification_level"))).alias("level_changed"),
    )


def standardise_work_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the work model of each label in the dataset."""
    return standardise_work_models(read_table(spark, data_dir, "posting_labels"))
