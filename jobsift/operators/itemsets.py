"""Exact frequent itemset mining for skills that co-occur in postings.

The input is distinct (job_id, skill) rows. No self-joins are used. Skills below the minimum support are pruned
first, postings with identical skills are collapsed into one weighted basket, and combinations are partially
aggregated in the task that generates them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    size,
    sort_array,
    when,
)

from jobsift.operators.parallel import lookup
from jobsift.operators.skills import count_postings_by
from jobsift.sources.workspace import materialise


def build_weighted_baskets(skills: DataFrame) -> DataFrame:
    """Return each distinct sorted `skills` array with its posting count as `weight`."""
    baskets = skills.groupBy("job_id").agg(
        sort_array(collect_list("skill")).alias("skills")
    )
    return baskets.groupBy("skills").agg(count("*").alias("weight"))


def _build_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    empty_itemset = array().cast("array<string>").alias("bundle")
    return _extend_itemsets(
        baskets.select(empty_itemset, col("skills").alias("rest"), "weight")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one skill, producing a row for every later skill in its basket."""
    exploded = itemsets.select("*", posexplode("rest").alias("position", "skill"))
    return exploded.select(
        array_append("bundle", col("skill")).alias("bundle"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        "weight",
    )


def find_frequent_pairs(skills: DataFrame, min_postings: int) -> DataFrame:
    """Return skill_a, skill_b, both_postings, postings_a and postings_b for pairs in at least `min_postings` postings.

    Every frequent pair must also occur outside the `min_postings - 1` widest postings (those with the most skills).
    Pair generation is quadratic, so it skips those postings; they only add to the counts of pairs found elsewhere.
    """
    skills = materialise(skills, "posting-skills")
    postings_by_width = count_postings_by(skills, "job_id", name="width").orderBy(
        desc("width"), "job_id"
    )
    is_wide = col("job_id").isin(
        [row.job_id for row in postings_by_width.take(min_postings - 1)]
    )
    frequent_skills = (
        skills.groupBy("skill")
        .agg(
            count("*").alias("postings"),
            collect_list(when(is_wide, col("job_id"))).alias("wide"),
        )
        .filter(col("postings") >= min_postings)
    )
    frequent_skills = materialise(frequent_skills, "common-skills")
    baskets = build_weighted_baskets(
        skills.filter(~is_wide).join(frequent_skills, "skill", "left_semi")
    )
    pairs = (
        _extend_itemsets(_build_singleton_itemsets(baskets))
        .groupBy(col("bundle")[0].alias("skill_a"), col("bundle")[1].alias("skill_b"))
        .agg(F.sum("weight").alias("narrow_postings"))
        .join(frequent_skills.toDF("skill_a", "postings_a", "wide_a"), "skill_a")
        .join(frequent_skills.toDF("skill_b", "postings_b", "wide_b"), "skill_b")
    )
    support = col("narrow_postings") + size(array_intersect("wide_a", "wide_b"))
    pair_counts = pairs.select(
        "skill_a", "skill_b", support.alias("both_postings"), "postings_a", "postings_b"
    )
    return pair_counts.filter(col("both_postings") >= min_postings)


def frequent_sets(skills: DataFrame, min_postings: int, max_size: int) -> DataFrame:
    """Return every frequent itemset of two to `max_size` skills as a sorted `bundle` with its `postings` count.

    Candidates are generated level by level, extending only frequent itemsets. FP-growth has no limit on itemset
    size, and would enumerate all 2^n subsets of a heavily duplicated posting with n skills.
    """
    frequent_skills = count_postings_by(skills, "skill").filter(
        col("postings") >= min_postings
    )
    baskets = materialise(
        build_weighted_baskets(lookup(skills, frequent_skills, "skill", "left_semi")),
        "baskets",
    )
    candidates = _build_singleton_itemsets(baskets)
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("bundle").agg(F.sum("weight").alias("postings"))
        levels.append(
            materialise(counts.filter(col("postings") >= min_postings), "frequent-sets")
        )
        candidates = candidates.join(levels[-1], "bundle", "left_semi")
    return reduce(DataFrame.unionByName, levels)
