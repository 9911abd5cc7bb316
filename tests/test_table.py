"""Test table storage and checkpoint directory resolution."""

from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest

from jobsift.sources.filesystem import FileSystem
from jobsift.sources.table import MissingTableError, Table
from jobsift.sources.warehouse import STAGING
from jobsift.sources.workspace import get_checkpoint_folder
from jobsift.streaming.runner import start
from tests.support import assert_rows, day, make_dataframe, posting, stopped_at


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table [1]", STAGING).open()


@pytest.fixture
def rows(spark):
    return make_dataframe(
        spark,
        "staged_postings",
        [posting("b", 1), posting("a", 1), posting("a", 1), posting("c", 2)],
    )


def ids(df):
    return sorted(row.job_id for row in df.collect())


def test_append_does_not_create_missing_table(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "absent", STAGING)
    with pytest.raises(MissingTableError):
        table.append(rows)
    assert not table.exists()


def test_append_with_same_token_is_idempotent(table, rows):
    assert ids(table.read()) == []
    assert (
        ids(table.append(rows, "one"))
        == ids(table.append(rows.limit(1), "one"))
        == ["a", "a", "b", "c"]
    )
    assert ids(table.append(rows.filter("job_id = 'c'"))) == ["c"]
    assert ids(table.read()) == ["a", "a", "b", "c", "c"]
    assert ids(table.read([day(2), day(9)])) == ["c", "c"]


def test_append_writes_sorted_parquet_partitioned_by_date(table, rows):
    table.append(rows)
    assert pq.read_table(f"{table.location()}/ingestion_date=2025-03-01")[
        "job_id"
    ].to_pylist() == ["a", "a", "b"]


@pytest.mark.parametrize(
    ("path_part", "occurrence", "committed"),
    [
        ("_FILES", 1, False),
        ("_pending", 1, False),
        ("ingestion_date=", 2, True),
        ("_appended", 1, True),
    ],
)
def test_interrupted_append_is_atomic(table, rows, path_part, occurrence, committed):
    with stopped_at(path_part, occurrence):
        table.append(rows, "one")
    assert ids(table.read()) == ids(table.read([day(1)])) == []
    assert len(ids(table.open().read())) == (4 if committed else 0)
    table.append(rows, "one")
    assert ids(table.read()) == ["a", "a", "b", "c"]


def test_null_key_fails_entire_write(spark, table):
    with pytest.raises(Exception, match="job_id must not be null"):
        table.append(
            make_dataframe(spark, "staged_postings", [posting("a"), posting(None)])
        )
    assert ids(table.open().read()) == []


def test_interrupted_or_invalid_replace_preserves_existing_rows(table, rows):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too few")

    table.append(rows)
    previous_location = table.location()
    with stopped_at("_READY"):
        table.replace(rows.filter("job_id = 'c'"))
    with pytest.raises(ValueError, match="1 rows"):
        table.replace(rows.limit(1), check=fail_validation)
    assert ids(table.read()) == ["a", "a", "b", "c"]
    table.replace(table.read().filter("job_id = 'b'"))
    assert ids(table.read()) == ["b"]
    assert table.superseded() == [previous_location]


def test_versions_are_listed_only_once(spark, table, rows):
    table.version()
    Table(spark, table.path, STAGING).replace(rows)
    with mock.patch.object(FileSystem, "entries", side_effect=AssertionError):
        assert table.version() == 1


def test_read_includes_history_until_table_is_replaced(spark, tmp_path, rows):
    table = Table(spark, tmp_path, STAGING, history=rows).open()
    table.append(make_dataframe(spark, "staged_postings", [posting("d", 2)]))
    assert ids(table.read([day(2)])) == ["c", "d"]
    assert_rows(table.replace(table.read()), table.read().collect())


def test_stream_returns_appended_rows_with_partition_dates(table, rows, tmp_path):
    table.append(rows)
    streamed_rows = []
    start(
        table.stream(),
        lambda batch_df, _: streamed_rows.extend(batch_df.collect()),
        str(tmp_path),
    ).awaitTermination()
    assert_rows(rows, streamed_rows)


def session(master, **settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoint_folder_uses_configured_path():
    assert (
        get_checkpoint_folder(
            session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_checkpoint_folder_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session("yarn"))
