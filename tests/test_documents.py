"""Tests for compiling and profiling JSON files and exporting labels. The malformed files are synthetic."""

import json
from collections import Counter

from jobsift.plans.documents.compile import (
    compile_files,
    compile_folder,
    compile_json_folder,
    to_long_format,
    get_skipped_files,
)
from jobsift.plans.documents.export import export_labels, restore_labels
from jobsift.plans.documents.profile import json_key_profile
from jobsift.sources.dataset import read_table
from tests import plain
from tests.support import assert_rows, make_dataframe, table_rows

TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def load_valid_documents(data_dir):
    parsed = {
        row["source_file"]: plain.parse_json_object(row["body"])
        for row in table_rows(data_dir, "json_files")
    }
    return {
        name: document
        for name, document in parsed.items()
        if name.endswith(".json") and document is not None
    }


def describe_json_value(value):
    json_type = TYPE_NAMES.get(type(value), "null")
    text = {"string": value, "boolean": json.dumps(value)}.get(json_type)
    return (
        json_type,
        text,
        float(value) if json_type == "number" else None,
        len(value) if json_type in ("array", "object") else None,
    )


def test_compiled_table_matches_python_reference(spark, data_dir):
    documents = {
        name: {
            "source_file_1" if key == "source_file" else key: value
            for key, value in document.items()
        }
        for name, document in load_valid_documents(data_dir).items()
    }
    keys = sorted({key for document in documents.values() for key in document})
    expected = [
        (name, key, position, *describe_json_value(document.get(key)))
        for name, document in documents.items()
        for position, key in enumerate(keys, start=1)
    ]
    assert_rows(compile_json_folder(spark, data_dir), expected)


def typed_paths(document, parent_path=()):
    for key, value in document.items():
        yield "/".join((*parent_path, key)), describe_json_value(value)[0]
        if isinstance(value, dict):
            yield from typed_paths(value, (*parent_path, key))


def test_key_profile_matches_python_reference(spark, data_dir):
    documents = load_valid_documents(data_dir)
    counts = Counter(
        typed_path
        for document in documents.values()
        for typed_path in set(typed_paths(document))
    )
    type_counts = Counter(path for path, json_type in counts if json_type != "null")
    expected = [
        (path, json_type, n, n / len(documents), type_counts[path] > 1)
        for (path, json_type), n in counts.items()
    ]
    assert_rows(json_key_profile(spark, data_dir), expected)


def test_compiles_folder_to_wide_table_without_data_loss(spark, tmp_path):
    documents = [
        {"n": n, "mixed": value}
        for n, value in enumerate([1, "1", {"a": [1, None]}, [True], 2.5, None])
    ]
    for i, document in enumerate(documents):
        (tmp_path / f"{i}.json").write_text(json.dumps(document))
    (tmp_path / "z.json").write_text(
        '{"N": "upper", "source_file": "inner", "source_file_1": "taken"}'
    )
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "list.json").write_text("[]")

    compiled = compile_folder(spark, tmp_path, str(tmp_path / "out"))

    assert compiled.table.dtypes == [
        ("source_file", "string"),
        ("N", "string"),
        ("mixed", "variant"),
        ("n~", "bigint"),
        ("source_file_1", "string"),
        ("source_file_2", "string"),
    ]
    assert [json.loads(record)["mixed"] for record in compiled.preview] == [
        1,
        "1",
        {"a": [1, None]},
        [True],
        2.5,
    ]
    assert_rows(
        compiled.skipped, [("empty.json", "invalid_json"), ("list.json", "not_object")]
    )
    stored_df = spark.read.parquet(str(tmp_path / "out" / "compiled.parquet"))
    assert stored_df.count() == 7
    assert_rows(
        stored_df.filter("N = 'upper'"),
        [("z.json", "upper", None, None, "taken", "inner")],
    )


def test_hidden_files_are_compiled_or_reported_as_skipped(spark, tmp_path):
    input_dir = tmp_path / "a folder [1] é%41"
    (input_dir / "_folder.json").mkdir(parents=True)
    for name, body in {
        "a.json": '{"n": 1}',
        "_b %20.json": '{"n": 2}',
        ".c.json": '{"n": 3}',
        "_d.json": "",
    }.items():
        (input_dir / name).write_text(body)
    compiled = compile_folder(spark, input_dir, str(tmp_path / "out"))
    assert_rows(compiled.table, [("a.json", 1), ("_b %20.json", 2), (".c.json", 3)])
    assert_rows(compiled.skipped, [("_d.json", "invalid_json")])


def json_files(spark, **bodies):
    return make_dataframe(
        spark,
        "json_files",
        [
            {"source_file": f"{name}.json", "body": body}
            for name, body in bodies.items()
        ],
    )


def test_preserves_values_of_keys_beyond_column_limit(spark, tmp_path):
    documents = {
        "many": {f"k{i:05d}": i for i in range(20_001)} | {"z": 1},
        "few": {"z": "text"},
    }
    files_df = json_files(
        spark, **{name: json.dumps(document) for name, document in documents.items()}
    )
    compiled_df = compile_files(files_df, str(tmp_path)).table
    assert compiled_df.columns[-2:] == ["z", "other_keys"]
    expected = [
        (f"{name}.json", key, position, *describe_json_value(document.get(key)))
        for name, document in documents.items()
        for position, key in enumerate(documents["many"], start=1)
    ]
    assert_rows(to_long_format(compiled_df), expected)


def test_preserves_raw_json_when_numbers_exceed_decimal_precision(spark, tmp_path):
    inexact_bodies = {
        "long": '{"n": 1234567890123456789012345678901234567890123}',
        "huge": '{"n": [1, 1e400]}',
    }
    compiled = compile_files(
        json_files(spark, exact='{"n": 1.25}', **inexact_bodies), str(tmp_path)
    )
    assert_rows(
        compiled.originals,
        [(f"{name}.json", body) for name, body in inexact_bodies.items()],
    )


def test_skips_files_exceeding_parser_limits(spark):
    def make_bodies(depth, num_digits, key_length):
        return [
            '{"a":' * depth + "1" + "}" * depth,
            f'{{"a": {"1" * num_digits}}}',
            f'{{"{"k" * key_length}": 1}}',
        ]

    at_limit, over_limit = (
        dict(zip("abc", make_bodies(*limits)))
        for limits in [(999, 1000, 50_000), (1000, 1001, 50_001)]
    )
    assert get_skipped_files(json_files(spark, **at_limit)).count() == 0
    assert_rows(
        get_skipped_files(json_files(spark, **over_limit)).select("reason"),
        [("invalid_json",)] * 3,
    )


def test_writes_no_output_without_valid_files(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"a": ')
    assert compile_folder(spark, tmp_path, str(tmp_path / "out")).skipped.count() == 1
    assert (
        compile_folder(spark, tmp_path / "missing", str(tmp_path / "out")).table.count()
        == 0
    )
    assert not (tmp_path / "out").exists()


def test_export_overwrites_previous_output_and_round_trips(
    spark, awkward_dir, tmp_path
):
    labels_df = read_table(spark, awkward_dir, "posting_labels")
    for _ in range(2):
        export_labels(labels_df, str(tmp_path))
    assert_rows(
        restore_labels(spark, str(tmp_path)),
        labels_df.dropna(subset="job_id").collect(),
    )
    assert "😀" in "".join(
        part_file.read_text("utf-8")
        for part_file in tmp_path.glob("labels.jsonl/part-*")
    )
