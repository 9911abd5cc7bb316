"""Map technology aliases to their canonical names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    zeroifnull,
)

from jobsift.functions.text import folded
from jobsift.operators.parallel import lookup, disable_broadcast
from jobsift.operators.postings import drop_null_job_ids
from jobsift.operators.skills import explode_label_leaves, skill_terms
from jobsift.schemas import BIGINT, BOOLEAN, SKILL_LISTS, TEXT, struct
from jobsift.sources.dataset import read_tables
from jobsift.sources.table import TableLayout, Table
from jobsift.sources.workspace import materialise, new_scratch_path

TERM_KEY = ["field", "term"]
POSTING_SKILLS = TableLayout(
    struct(job_id=TEXT, field=TEXT, term=TEXT, mentions=BIGINT, known=BOOLEAN),
    description="Each posting's skills under their standard names",
)
_TABLES = ("posting_labels", "label_vocabulary")


def spellings(vocabulary: DataFrame) -> DataFrame:
    """Return one row per field and normalised alias (`term`), keeping the canonical name that sorts first."""
    return vocabulary.groupBy("field", folded("alias").alias("term")).agg(
        F.min("canonical").alias("canonical")
    )


def standardise_skills(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count skill mentions per posting and field, using the canonical name where the vocabulary has one."""
    mapped_terms = lookup(skill_terms(labels), spellings(vocabulary), TERM_KEY, "left")
    return mapped_terms.groupBy(
        "job_id", "field", coalesce("canonical", "term").alias("term")
    ).agg(count("*").alias("mentions"), (count("canonical") > 0).alias("known"))


def write_standard_skills(
    labels: DataFrame, vocabulary: DataFrame, table_path: str
) -> DataFrame:
    """Overwrite the table with the output of `standardise_skills` and return its contents."""
    return Table(labels.sparkSession, table_path, POSTING_SKILLS).replace(
        standardise_skills(labels, vocabulary)
    )


def standardise_skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the skill names in the dataset's labels to their canonical names."""
    return write_standard_skills(
        *read_tables(spark, data_dir, *_TABLES),
        new_scratch_path(spark, "posting-skills"),
    )


def _count_postings_per_term(terms: DataFrame) -> DataFrame:
    return terms.groupBy(TERM_KEY).agg(count_distinct("job_id").alias("postings"))


def _extract_segment(
    text_col: str,
    alias_len: Column,
    index: Column,
    shift: Column | int,
    num_segments: int,
) -> Column:
    """Build a blocking key from the alias length, segment index and substring at that segment's shifted position."""
    start, end = (
        floor(alias_len * boundary / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    return concat_ws(
        ":", alias_len, index, substr(text_col, start + shift + 1, end - start)
    )


def _fuzzy_match_aliases(
    terms: DataFrame, aliases: DataFrame, max_edits: int
) -> DataFrame:
    """Match terms to the canonical names of same-field aliases within `max_edits` edits. May return duplicates.

    If an alias is split into `max_edits + 1` segments, at least one appears unchanged in a matching term at a
    nearby position. Only these candidate pairs are compared; see Li et al., "Pass-Join" (2011).
    """
    num_segments = max_edits + 1
    alias_len = col("chars")
    index = col("number")
    segment_indices = explode(sequence(lit(0), lit(max_edits)))
    segments = aliases.toDF("field", "alias", "suggestion").withColumn(
        "number", segment_indices
    )
    segments = segments.withColumn(
        "segment", _extract_segment("alias", length("alias"), index, 0, num_segments)
    ).drop("number")
    length_diff = length("term") - alias_len
    remaining_edits = max_edits - index
    probes = (
        terms.withColumn(
            "chars",
            explode(sequence(length("term") - max_edits, length("term") + max_edits)),
        )
        .withColumn("number", segment_indices)
        .withColumn("shift", explode(sequence(-index, index)))
        .filter(F.abs(length_diff - col("shift")) <= remaining_edits)
        .select(
            *TERM_KEY,
            _extract_segment(
                "term", alias_len, index, col("shift"), num_segments
            ).alias("segment"),
        )
    )
    candidates = disable_broadcast(probes).join(segments, ["field", "segment"])
    return candidates.withColumn(
        "edit_distance", levenshtein("term", "alias", max_edits)
    ).filter("edit_distance >= 0")


def unknown_terms(
    labels: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return out-of-vocabulary skills with the canonical name of the nearest alias within `max_edits`, if any."""
    aliases = spellings(vocabulary)
    unmatched = materialise(
        _count_postings_per_term(
            lookup(skill_terms(labels), aliases, TERM_KEY, "left_anti")
        ),
        "unknown-terms",
    )
    best_match = F.min(F.struct("edit_distance", "suggestion")).alias("nearest")
    suggestions = (
        _fuzzy_match_aliases(unmatched, aliases, max_edits)
        .groupBy(TERM_KEY)
        .agg(best_match)
    )
    return unmatched.join(suggestions, TERM_KEY, "left").select(
        *TERM_KEY, "postings", "nearest.suggestion", "nearest.edit_distance"
    )


def unknown_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset's unknown skill names and suggest canonical names for likely misspellings."""
    return unknown_terms(*read_tables(spark, data_dir, *_TABLES))


def resolve_final_names(vocabulary: DataFrame) -> DataFrame:
    """Resolve each alias to the `final_name` at the end of its alias chain and count the `hops` to it.

    Uses pointer jumping: each iteration doubles the distance covered by unresolved chains. Once an iteration
    resolves none, the remaining chains lead into cycles, and both columns are null for them.
    """
    edges = spellings(vocabulary)
    next_edges = edges.select(
        "field", col("term").alias("next"), col("canonical").alias("next_name")
    )
    is_terminal = col("next_name").isNull() | (col("next_name") == col("canonical"))
    chains = (
        edges.withColumn("next", folded("canonical"))
        .join(next_edges, ["field", "next"], "left")
        .select(
            *TERM_KEY,
            "canonical",
            lit(1).alias("hops"),
            when(~is_terminal, col("next")).alias("next"),
        )
    )
    unresolved_count = None
    while True:
        chains = materialise(chains, "alias-chains")
        previous_count = unresolved_count
        unresolved_count = chains.filter(col("next").isNotNull()).count()
        if unresolved_count in (0, previous_count):
            break
        successors = chains.select(
            "field",
            col("term").alias("next"),
            F.struct("canonical", "hops", "next").alias("rest"),
        )
        chains = chains.join(successors, ["field", "next"], "left").select(
            *TERM_KEY,
            coalesce("rest.canonical", "canonical").alias("canonical"),
            (col("hops") + zeroifnull("rest.hops")).alias("hops"),
            col("rest.next").alias("next"),
        )
    resolved = when(
        col("next").isNull(), F.struct(col("canonical").alias("final_name"), "hops")
    )
    return chains.select(*TERM_KEY, resolved.alias("end")).select(*TERM_KEY, "end.*")


def renamed_skills(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each skill alias used in the labels with its current canonical name and posting count."""
    terms = explode_label_leaves(drop_null_job_ids(labels), SKILL_LISTS).withColumn(
        "term", folded("item")
    )
    return resolve_final_names(vocabulary).join(
        _count_postings_per_term(terms), TERM_KEY
    )


def alias_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the skill names in the dataset's labels to their current canonical names."""
    return renamed_skills(*read_tables(spark, data_dir, *_TABLES))
