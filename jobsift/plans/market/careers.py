"""Career reports by role: top skills, required experience, skill gaps between levels and learning paths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    percentile,
    posexplode,
    size,
    when,
    zeroifnull,
)

from jobsift.functions.numbers import exact
from jobsift.functions.text import normalise_label
from jobsift.operators.parallel import lookup
from jobsift.operators.postings import get_posting_ids, row_count, drop_null_job_ids
from jobsift.operators.ranking import most_frequent_value, top_n_per_group
from jobsift.operators.skills import (
    leaf,
    get_posting_roles,
    posting_skills,
    count_postings_by,
    count_skills_by_group,
    join_skill_set,
    join_skills,
)
from jobsift.sources.dataset import read_table
from jobsift.sources.workspace import materialise

# Seniority levels in ascending order.
CAREER_LADDER = ["Junior", "Mid-Level", "Senior", "Lead"]
MIN_ROLE_POSTINGS = 5
MIN_LEVEL_POSTINGS = 3


def get_top_skills_by_role(labels: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each role's most requested skills, with their share within the role and lift over all postings."""
    overall_counts = count_postings_by(
        posting_skills(labels), "skill", name="everywhere"
    )
    counts = count_skills_by_group(get_posting_roles(labels), labels, "role").filter(
        col("group_postings") >= MIN_ROLE_POSTINGS
    )
    top_skills = top_n_per_group(
        counts, ["role"], [desc("postings"), "skill"], top_n, "skill_rank"
    )
    share = col("postings") / col("group_postings")
    overall_share = col("everywhere") / row_count(get_posting_ids(labels))
    return lookup(top_skills, overall_counts, "skill").select(
        "role",
        "skill_rank",
        "skill",
        "postings",
        share.alias("role_share"),
        (share / overall_share).alias("lift"),
    )


def role_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most requested skills for each role in the dataset."""
    return get_top_skills_by_role(read_table(spark, data_dir, "posting_labels"))


def get_next_level_skills(labels: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the skills whose share of postings grows most between consecutive seniority levels of each role."""
    level_rank = (
        array_position(lit(CAREER_LADDER), leaf("role_seniority"))
        .cast("int")
        .alias("rung")
    )
    role_postings = get_posting_roles(labels, level_rank).filter(col("rung") > 0)

    def with_previous_level_count(
        counts: DataFrame, count_col: str, *keys: str
    ) -> DataFrame:
        previous_level = Window.partitionBy(*keys).orderBy("rung").rangeBetween(-1, -1)
        return counts.withColumn(
            f"{count_col}_below", zeroifnull(F.sum(count_col).over(previous_level))
        )

    level_totals = with_previous_level_count(
        count_postings_by(role_postings, "role", "rung", name="size"), "size", "role"
    )
    counts = count_postings_by(
        join_skills(role_postings, labels), "role", "rung", "skill"
    )
    transitions = lookup(
        with_previous_level_count(counts, "postings", "role", "skill"),
        level_totals.filter(least("size", "size_below") >= MIN_LEVEL_POSTINGS),
        ["role", "rung"],
    )
    # Numerator of the difference between the two shares. All skills in a transition have the same denominator.
    gain = exact("postings") * col("size_below") - exact("postings_below") * col("size")
    return top_n_per_group(
        transitions.filter(gain > 0),
        ["role", "rung"],
        [gain.desc(), "skill"],
        top_n,
        "gap_rank",
    ).select(
        "role",
        get(lit(CAREER_LADDER), col("rung") - 2).alias("from_level"),
        get(lit(CAREER_LADDER), col("rung") - 1).alias("to_level"),
        "gap_rank",
        "skill",
        (col("postings_below") / col("size_below")).alias("from_share"),
        (col("postings") / col("size")).alias("to_share"),
    )


def seniority_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend skills to learn for the next seniority level of each role in the dataset."""
    return get_next_level_skills(read_table(spark, data_dir, "posting_labels"))


def compute_experience_percentiles(labels: DataFrame) -> DataFrame:
    """Summarise the distribution of minimum required years of experience per role and seniority.

    The percentiles are exact. Spark keeps one counter per distinct value rather than buffering the rows.
    """
    role = normalise_label(leaf("role_title")).alias("role")
    seniority = normalise_label(leaf("role_seniority")).alias("seniority")
    labels_with_years = drop_null_job_ids(labels).filter(
        leaf("experience_years_min").isNotNull()
    )
    postings = labels_with_years.groupBy(role, seniority, "job_id").agg(
        F.min(leaf("experience_years_min")).alias("years")
    )
    return postings.groupBy("role", "seniority").agg(
        count("*").alias("postings"),
        F.min("years").alias("min_years"),
        F.max("years").alias("max_years"),
        avg("years").alias("mean_years"),
        percentile("years", 0.5).alias("median_years"),
        percentile("years", 0.9).alias("p90_years"),
    )


def experience_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the years of experience required for each role and seniority level in the dataset."""
    return compute_experience_percentiles(read_table(spark, data_dir, "posting_labels"))


def _extend_learning_paths(skill_sets: DataFrame, paths: DataFrame) -> DataFrame:
    """Append to each role's path the most frequent missing skill among postings with under 50% skill coverage."""
    missing = array_except("skills", "learnt")
    counts = (
        skill_sets.join(paths.select("role", "learnt"), "role")
        .select(
            "role",
            "weight",
            explode(when(size(missing) * 2 > size("skills"), missing)).alias("skill"),
        )
        .groupBy("role", "skill")
        .agg(F.sum("weight").alias("postings"))
    )
    next_step = {
        "learnt": most_frequent_value(col("skill"), col("postings")),
        "helped": F.max("postings"),
    }
    append_exprs = (
        array_compact(array_append(F.max(name), value)).alias(name)
        for name, value in next_step.items()
    )
    return (
        counts.unionByName(paths, allowMissingColumns=True)
        .groupBy("role")
        .agg(*append_exprs)
    )


def build_greedy_learning_paths(labels: DataFrame, max_steps: int = 10) -> DataFrame:
    """Greedily order the skills to learn for each role. `in_reach` counts postings with at least 50% skill coverage.

    Each step processes all roles in one distributed pass, so even a large role is spread across the
    cluster. Only each role's current path is materialised between passes.
    """
    postings = join_skill_set(get_posting_roles(labels), labels)
    skill_sets = materialise(
        count_postings_by(postings, "role", "skills", name="weight"), "role-baskets"
    )
    roles = (
        skill_sets.groupBy("role")
        .agg(F.sum("weight").alias("size"))
        .filter(col("size") >= MIN_ROLE_POSTINGS)
    )
    paths = roles.selectExpr(
        "role", "array()::array<string> AS learnt", "array()::array<bigint> AS helped"
    )
    for _ in range(max_steps):
        paths = materialise(_extend_learning_paths(skill_sets, paths), "learning-paths")

    step_no = col("step") + 1
    num_covered = size(array_intersect("skills", F.slice("learnt", 1, step_no)))
    return (
        skill_sets.join(
            paths.select("*", posexplode("learnt").alias("step", "skill")), "role"
        )
        .groupBy(
            "role",
            step_no.alias("step_no"),
            "skill",
            get("helped", "step").alias("helped_postings"),
        )
        .agg(
            F.sum(
                when(num_covered * 2 >= size("skills"), col("weight")).otherwise(0)
            ).alias("in_reach")
        )
    )


def learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the first ten skills to learn for each role in the dataset."""
    return build_greedy_learning_paths(read_table(spark, data_dir, "posting_labels"))
