"""Evaluate the models against score thresholds on held-out postings."""

import json
from collections import Counter, defaultdict
from statistics import mean

import pytest

from jobsift.plans.labelling.job import label_new_postings
from jobsift.plans.learning.clusters import (
    career_path_clusters,
    describe_clusters,
    with_skill_vectors,
)
from jobsift.plans.learning.extractor import (
    LexiconExtractor,
    train_extractor,
    lexicon_extractor,
)
from jobsift.plans.learning.linear import (
    classify_seniority,
    estimate_experience,
    experience_regressor,
    load_model,
    extract_posting_terms,
    seniority_classifier,
)
from jobsift.plans.learning.tagger import learned_skill_tagger, tag_common_skills
from jobsift.plans.learning.training_set import write_training_set
from jobsift.sources.dataset import read_table, read_tables
from tests import plain
from tests.support import (
    assert_rows,
    make_dataframe,
    label,
    posting,
    table_rows,
    write_dataset,
)


@pytest.fixture
def tables(spark, sample_dir):
    return read_tables(spark, sample_dir, "staged_postings", "posting_labels")


def filter_by_split(rows, split):
    return [row for row in rows if row.split == split]


def test_seniority_classifier_beats_majority_class_baseline(
    spark, sample_dir, tables, tmp_path
):
    scored = classify_seniority(
        *tables, read_table(spark, sample_dir, "label_vocabulary"), str(tmp_path)
    )
    rows = scored.predictions.collect()
    held_out = filter_by_split(rows, "test")
    assert {row.job_id[-1] for row in held_out} == {"0", "5"}
    assert {row.predicted for row in rows} <= {
        row.label for row in filter_by_split(rows, "train")
    }
    assert scored.score == pytest.approx(
        mean(row.predicted == row.label for row in held_out)
    )
    assert (
        scored.score
        >= max(Counter(row.label for row in held_out).values()) / len(held_out) + 0.3
    )
    reloaded = load_model(str(tmp_path)).transform(extract_posting_terms(tables[0]))
    assert_rows(
        reloaded.select("job_id", "predicted"),
        [(row.job_id, row.predicted) for row in rows],
    )


def test_experience_regressor_beats_mean_baseline(tables, tmp_path):
    scored = estimate_experience(*tables, str(tmp_path))
    rows = scored.predictions.collect()
    held_out = filter_by_split(rows, "test")
    train_mean = mean(row.label_years for row in filter_by_split(rows, "train"))
    assert min(row.predicted_years for row in rows) >= 0
    assert scored.score == pytest.approx(
        mean(abs(row.predicted_years - row.label_years) for row in held_out)
    )
    assert scored.score <= 0.7 * mean(
        abs(train_mean - row.label_years) for row in held_out
    )


def test_tagger_predicts_most_frequent_skills(sample_dir, tables, tmp_path):
    scored = tag_common_skills(*tables, str(tmp_path))
    rows = scored.predictions.collect()
    skills = plain.skills_by_posting(table_rows(sample_dir, "posting_labels"))
    skill_counts = Counter(
        skill
        for job_id in {row.job_id for row in filter_by_split(rows, "train")}
        for skill in skills[job_id]
    )
    assert {row.skill for row in rows} == set(
        sorted(skill_counts, key=lambda skill: (-skill_counts[skill], skill))[:20]
    )
    assert all(
        row.labelled
        == (row.skill in skills[row.job_id] if row.job_id in skills else None)
        for row in rows
    )
    confusion = Counter(
        row.labelled + row.predicted for row in filter_by_split(rows, "test")
    )
    assert scored.score == pytest.approx(
        2 * confusion[2] / (2 * confusion[2] + confusion[1])
    )
    assert scored.score >= 0.7


def squared_distances(baskets):
    sums = Counter()
    for skills in baskets:
        sums.update(dict.fromkeys(skills, len(skills) ** -0.5))
    return len(baskets) - sum(value**2 for value in sums.values()) / len(baskets)


def test_clusters_are_compact_and_determined_by_skills(spark, data_dir):
    labels = table_rows(data_dir, "posting_labels")
    skills = {
        job_id: skill_set
        for job_id, skill_set in plain.skills_by_posting(labels).items()
        if skill_set
    }
    rows = career_path_clusters(spark, data_dir).collect()
    clusters = defaultdict(list)
    assert sorted(row[:2] for row in rows) == sorted(
        (job_id, len(skill_set)) for job_id, skill_set in skills.items()
    )
    for row in rows:
        clusters[row.cluster_id].append(frozenset(skills[row.job_id]))
    assert set(clusters) <= set(range(12))
    assert sum(len(set(members)) for members in clusters.values()) == len(
        set(map(frozenset, skills.values()))
    )
    if len(rows) >= 500:
        assert sum(
            map(squared_distances, clusters.values())
        ) <= 0.88 * squared_distances(skills.values())


def test_skill_vectors_retain_rare_skills_at_high_cardinality(spark):
    postings = spark.range(40_000).selectExpr(
        "array('common', 'rare ' || id) AS skills"
    )
    assert (
        mean(
            len(row.features.indices)
            for row in with_skill_vectors(postings).select("features").collect()
        )
        > 1.999
    )


def test_describe_clusters_returns_sizes_and_top_skills(spark):
    rows = [(0, ["a", "c"]), (0, ["b", "c"]), (0, ["c", "d"]), (3, ["x"])]
    clustered = spark.createDataFrame(rows, "cluster_id int, skills array<string>")
    assert describe_clusters(clustered, top_n=2) == [(0, 3, ["c", "a"]), (3, 1, ["x"])]


def test_regressor_uses_rare_terms_in_large_vocabulary(spark, tmp_path):
    common = " ".join(f"w{i}" for i in range(33_000))
    texts = {
        "1": f"{common} junior novice",
        "2": f"{common} veteran expert",
        "3": common,
    }
    staged = make_dataframe(
        spark,
        "staged_postings",
        [posting(job_id, job_description=text) for job_id, text in texts.items()],
    )
    labels = make_dataframe(
        spark,
        "posting_labels",
        [label(job_id, experience_years_min=n) for job_id, n in zip(texts, (0, 10, 5))],
    )
    predictions = estimate_experience(staged, labels, str(tmp_path)).predictions
    years = dict(predictions.select("job_id", "predicted_years").collect())
    assert years["2"] - years["1"] > 5


def test_extractor_reproduces_labels_and_works_as_labeller(
    spark, sample_dir, tables, tmp_path
):
    scored = train_extractor(*tables, str(tmp_path))
    assert scored.score >= 0.6
    assert (
        min(
            scored.field_scores["general_purpose"],
            scored.field_scores["specification_level"],
        )
        >= 0.6
    )
    assert {
        plain.answer_status(row.label_json) for row in scored.predictions.collect()
    } == {"loaded"}
    outcomes = label_new_postings(
        spark, sample_dir, LexiconExtractor(spark, str(tmp_path))
    ).collect()
    assert {row.status for row in outcomes} == {"loaded", "blank_text"}
    assert mean(row.skill_items for row in outcomes if row.status == "loaded") > 3


@pytest.mark.parametrize(
    "job",
    [
        seniority_classifier,
        experience_regressor,
        learned_skill_tagger,
        lexicon_extractor,
    ],
)
@pytest.mark.parametrize("trained", [False, True])
def test_models_handle_empty_training_set_or_single_example_without_text(
    spark, tmp_path, job, trained
):
    train_fields = {
        "role_seniority": "Senior",
        "experience_years_min": 4,
        "query": ["x"],
    }
    test_fields = {
        "role_seniority": "Junior",
        "experience_years_min": 0,
        "query": ["y"],
    }
    levels = [
        {"field": "role_seniority", "alias": name, "canonical": name}
        for name in ("Junior", "Senior")
    ]
    data_dir = write_dataset(
        tmp_path,
        staged_postings=[
            posting("1"),
            posting("5", job_title="é", job_description="y"),
            posting("7"),
        ],
        posting_labels=[label("1", **train_fields)] * trained
        + [label("5", **test_fields), label(None, **test_fields)],
        label_vocabulary=levels,
    )
    held_out = [
        row[-1] for row in job(spark, data_dir).collect() if row.split == "test"
    ]
    expected = {
        seniority_classifier: ["Senior" if trained else None],
        experience_regressor: [4.0 if trained else None],
        learned_skill_tagger: [False] * trained,
    }
    if job is lexicon_extractor:
        default_label = {
            "location_and_work_model": {"specification_level": "Not Specified"}
        }
        assert [plain.conform_to_type(json.loads(text)) for text in held_out] == [
            plain.conform_to_type(default_label)
        ]
    else:
        assert held_out == expected[job]


def test_training_set_reports_dropped_example_counts(spark, tmp_path):
    # The system prompt and descriptions are synthetic test data.
    texts = {"fits": "é", "blank": " ", "long": "x" * 2000, "bare": "text"}
    staged = make_dataframe(
        spark,
        "staged_postings",
        [posting(job_id, job_description=text) for job_id, text in texts.items()],
    )
    labels = [
        label(job_id, role_title="T") for job_id in ("fits", "fits", "blank", "long")
    ] + [label("bare")]
    result = write_training_set(
        staged,
        make_dataframe(spark, "posting_labels", labels),
        str(tmp_path),
        "Be brief.",
        400,
    )
    assert (result.dropped_empty, result.dropped_too_long) == (2, 1)
    (line,) = "".join(
        part.read_text("utf-8") for part in tmp_path.glob("examples.jsonl/part-*")
    ).splitlines()
    assert json.loads(line)["example"].startswith(
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n"
    )
    assert "é" in line
