"""Test term suggestions, alias chain resolution, label standardisation and the dictionary labeller."""

import json
import random
from collections import Counter, defaultdict

from jobsift.operators.skills import leaf
from jobsift.plans.labelling.prompts import build_vocabulary_preamble
from jobsift.plans.vocabulary.labels import standardise_labels, with_standard_names
from jobsift.plans.vocabulary.names import (
    resolve_final_names,
    unknown_term_suggestions,
    unknown_terms,
)
from jobsift.plans.vocabulary.sql import DICTIONARY_TAGS_SQL
from jobsift.plans.vocabulary.tagging import DictionaryLabeller, dictionary_labelling
from jobsift.schemas import SKILL_LISTS
from tests import plain
from tests.support import (
    assert_rows,
    make_dataframe,
    label,
    posting,
    run_sql,
    table_rows,
    write_dataset,
)


def vocabulary(spark, field, *entries):
    return make_dataframe(
        spark,
        "label_vocabulary",
        [{"field": field, "alias": a, "canonical": c} for a, c in entries],
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_suggestions_match_brute_force_search(spark, data_dir):
    aliases = defaultdict(list)
    job_ids_by_term = defaultdict(set)
    for row in table_rows(data_dir, "label_vocabulary"):
        aliases[row["field"]].append(
            (plain.trim(row["alias"]).lower(), row["canonical"])
        )
    for row in table_rows(data_dir, "posting_labels"):
        for field in SKILL_LISTS:
            for item in plain.get_leaf_value(row, field.name) or []:
                if row["job_id"] is not None and plain.trim(item):
                    job_ids_by_term[field.name, plain.trim(item).lower()].add(
                        row["job_id"]
                    )
    expected = []
    for (field, term), job_ids in job_ids_by_term.items():
        distance, name = min(
            [
                (3, ""),
                *((edit_distance(term, alias), name) for alias, name in aliases[field]),
            ]
        )
        if distance:
            expected.append(
                (
                    field,
                    term,
                    len(job_ids),
                    *((name, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_rows(unknown_term_suggestions(spark, data_dir), expected)


def test_resolves_long_alias_chains_and_returns_null_for_cycles(spark):
    chain = [(f"n{number}", f"N{number + 1}") for number in range(40)]
    resolved = resolve_final_names(
        vocabulary(
            spark, "query", *chain, ("in", "A"), ("a", "B"), ("b", "C"), ("c", "A")
        )
    )
    unresolved_rows = [("query", term, None, None) for term in ("in", "a", "b", "c")]
    assert_rows(
        resolved,
        [("query", f"n{number}", "N40", 40 - number) for number in range(40)]
        + unresolved_rows,
    )


def test_maps_label_values_to_canonical_names(spark):
    vocab = vocabulary(
        spark, "query", ("rqx", "RQX"), ("old", "rqx"), ("s3", "S3"), ("s", "S")
    )
    vocab = vocab.union(vocabulary(spark, "role_seniority", ("sr", "Senior")))
    spellings = [" Old", "RQX3", "rqx 3.x", "s3", "s v2.1", " Other 2 ", " ", None]
    rows = [
        label("1", query=spellings, role_seniority="SR", role_title=" x"),
        label("2"),
    ]
    labels = make_dataframe(spark, "posting_labels", rows)
    standardised = with_standard_names(labels, vocab)
    assert standardised.dtypes == labels.dtypes
    assert_rows(
        standardised.select(
            *map(leaf, ("query", "role_seniority", "role_title")), "benefits"
        ),
        [
            (["RQX", "S3", "S", "Other 2"], "Senior", " x", None),
            (None, None, None, None),
        ],
    )


def test_handles_large_vocabulary(spark):
    vocab = vocabulary(
        spark,
        "query",
        *((f"alias {number}x", f"Name{number}") for number in range(50_000)),
    )
    labels = make_dataframe(
        spark, "posting_labels", [label("1", query=["Alias 49999x", "alias 7x"])]
    )
    assert_rows(
        with_standard_names(labels, vocab).select(leaf("query")),
        [(["Name49999", "Name7"],)],
    )
    assert "Name7" not in build_vocabulary_preamble(vocab)


def test_fuzzy_matching_finds_nearest_alias_for_short_terms(spark):
    rng = random.Random(1)
    aliases, terms = (
        {"".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(n)}
        for n in (40, 1500)
    )
    labels = make_dataframe(spark, "posting_labels", [label("1", query=list(terms))])
    suggestions = unknown_terms(
        labels, vocabulary(spark, "query", *zip(aliases, aliases))
    )
    nearest = {
        term: min((edit_distance(term, alias), alias) for alias in aliases)
        for term in terms - aliases
    }
    expected = [
        (term, *(best if best[0] <= 2 else (None, None)))
        for term, best in nearest.items()
    ]
    assert_rows(suggestions.select("term", "edit_distance", "suggestion"), expected)


def test_standardise_labels_is_idempotent(spark, sample_dir, tmp_path):
    first_pass = standardise_labels(spark, sample_dir).collect()
    assert len(first_pass) == len(table_rows(sample_dir, "posting_labels"))
    labels = [
        {"job_id": row.job_id, **json.loads(row.label_json)} for row in first_pass
    ]
    rerun_dir = write_dataset(
        tmp_path,
        posting_labels=labels,
        label_vocabulary=table_rows(sample_dir, "label_vocabulary"),
    )
    assert_rows(standardise_labels(spark, rerun_dir), first_pass)


def test_dictionary_labeller_extracts_skills_and_experience_years(spark):
    labeller = DictionaryLabeller(
        vocabulary(spark, "query", ("rqx", "RQX"), ("pl/rqx", "PL/RQX"))
    )
    requests = make_dataframe(
        spark, "staged_postings", [posting("1", job_description="PL/RQX for 2-4 years")]
    )
    reply = json.loads(
        labeller(requests.select("job_id", "job_description")).first().raw_json
    )
    actual = [
        plain.get_leaf_value(reply, name)
        for name in ("query", "experience_years_min", "experience_years_max")
    ]
    assert actual == [["PL/RQX", "RQX"], 2, 4]


def test_dictionary_labelling_tags_unlabelled_postings_with_descriptions(
    spark, data_dir
):
    tag_counts = Counter(
        job_id for job_id, *_ in run_sql(data_dir, DICTIONARY_TAGS_SQL)[1]
    )
    labelled_ids = {row["job_id"] for row in table_rows(data_dir, "posting_labels")}
    expected = [
        (
            (job_id, "loaded", tag_counts[job_id])
            if plain.trim(row["job_description"])
            else (job_id, "blank_text", None)
        )
        for job_id, row in plain.latest_row_by_posting(
            table_rows(data_dir, "staged_postings")
        ).items()
        if job_id not in labelled_ids
    ]
    assert_rows(
        dictionary_labelling(spark, data_dir).select("job_id", "status", "skill_items"),
        expected,
    )
