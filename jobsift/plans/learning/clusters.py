"""Discover career paths by clustering postings on their skills, regardless of job title."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from jobsift.operators.ranking import top_n_per_group
from jobsift.operators.skills import count_postings_by, skill_sets
from jobsift.sources.dataset import read_table
from jobsift.sources.workspace import materialise

log = logging.getLogger(__name__)

# Number of hashed features. Bounds the centroid size regardless of the number of distinct skills.
SKILL_DIMENSIONS = 1 << 16


class Cluster(NamedTuple):
    """A cluster's size and most frequent skills."""

    cluster_id: int
    postings: int
    skills: list[str]


def with_skill_vectors(postings: DataFrame) -> DataFrame:
    """Add `features`: an L2-normalised vector of a posting's `skills`, weighted equally (no IDF)."""
    counts = HashingTF(
        inputCol="skills", outputCol="counts", numFeatures=SKILL_DIMENSIONS
    ).transform(postings)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def cluster_postings(
    labels: DataFrame, num_clusters: int = 12, seed: int = 1
) -> DataFrame:
    """Run k-means on normalised skill vectors. Return job_id, skills and cluster_id for each posting with a skill."""
    postings = materialise(skill_sets(labels), "skill-sets")
    if postings.isEmpty():
        return postings.withColumn("cluster_id", lit(0))
    vectors = with_skill_vectors(postings)
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id").fit(vectors)
    return model.transform(vectors).select("job_id", "skills", "cluster_id")


def describe_clusters(clustered: DataFrame, top_n: int = 5) -> list[Cluster]:
    """Return each cluster's size and most frequent skills, to help interpret and name it."""
    skill_counts = count_postings_by(
        clustered.select("cluster_id", explode("skills").alias("skill")),
        "cluster_id",
        "skill",
    )
    top_skills = top_n_per_group(
        skill_counts, ["cluster_id"], [desc("postings"), "skill"], top_n, "place"
    )
    skill_lists = top_skills.groupBy("cluster_id").agg(
        sort_array(collect_list(struct("place", "skill")))["skill"]
    )
    return sorted(
        Cluster(*row)
        for row in count_postings_by(clustered, "cluster_id")
        .join(skill_lists, "cluster_id")
        .collect()
    )


def career_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dataset's labelled postings into twelve career paths."""
    clustered = cluster_postings(read_table(spark, data_dir, "posting_labels"))
    for cluster in describe_clusters(clustered):
        log.info("Cluster %d has %d postings; its commonest skills are %s", *cluster)
    return clustered.select(
        "job_id", size("skills").cast("bigint").alias("skill_count"), "cluster_id"
    )
