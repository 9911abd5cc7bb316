"""Group postings that an employer reposted under new job IDs into a single vacancy.

Each posting has up to two signatures: (company, title, location) and (company, description). A posting
links its two signatures, so repost groups are the connected components of a graph over signatures.
This avoids generating pairs of postings, however many of them share a signature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, sha2, unhex

from jobsift.functions.text import folded, null_if_placeholder
from jobsift.operators.components import connected_components
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import current_rows
from jobsift.sources.dataset import read_table
from jobsift.sources.workspace import materialise


def _signature(*columns: str) -> Column:
    """Return a SHA-256 digest of the normalised column values, or null if any of them is missing."""
    digests = (sha2(null_if_placeholder(folded(name)), 256) for name in columns)
    return unhex(sha2(concat(*digests), 256))


def _build_signature_edges(signatures_df: DataFrame) -> DataFrame:
    """Build edges between headline signatures that share a description, linking each to the smallest of them."""
    signature_pairs_df = signatures_df.select("headline", "text").dropna().distinct()
    hubs_df = signature_pairs_df.groupBy("text").agg(
        F.min("headline").alias("hub"), count("*").alias("headlines")
    )
    return lookup(signature_pairs_df, hubs_df.filter(col("headlines") > 1), "text")


def group_reposts(staged_df: DataFrame) -> DataFrame:
    """Group reposts transitively and return each posting with its group's minimum job_id, size and first seen date."""
    current_df = current_rows(
        staged_df, "company_name", "job_title", "location", "job_description"
    )
    fallback_signature = unhex(sha2(concat(lit("posting "), "job_id"), 256))
    signatures_df = current_df.select(
        "job_id",
        "first_seen",
        coalesce(
            _signature("company_name", "job_title", "location"), fallback_signature
        ).alias("headline"),
        _signature("company_name", "job_description").alias("text"),
    )
    signatures_df = materialise(signatures_df, "posting-signatures")
    components_df = connected_components(
        _build_signature_edges(signatures_df), "headline", "hub"
    ).withColumnRenamed("node", "headline")
    members_df = signatures_df.join(components_df, "headline", "left").withColumn(
        "vacancy", coalesce("component", "headline")
    )
    groups_df = members_df.groupBy("vacancy").agg(
        F.min("job_id").alias("group_id"),
        count("*").alias("group_size"),
        F.min("first_seen").alias("group_first_seen"),
    )
    return lookup(members_df, groups_df, "vacancy").select(
        "job_id", "group_id", "group_size", "group_first_seen"
    )


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the dataset's postings into distinct vacancies."""
    return group_reposts(read_table(spark, data_dir, "staged_postings"))
