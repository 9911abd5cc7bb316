"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from jobsift.schemas import LEAF_BY_NAME
from jobsift.sources.dataset import SCHEMAS
from jobsift.sources.filesystem import FileSystem


def day(day_of_month):
    return date(2025, 3, day_of_month)


def posting(job_id, day_of_month=1, source_file="page.html", **columns):
    """Build a staged posting row ingested on the given day of March 2025."""
    return {
        "job_id": job_id,
        "ingestion_date": day(day_of_month),
        "source_file": source_file,
        **columns,
    }


def label(job_id, **leaves):
    """Build a label row from unqualified leaf field names; structs with no fields set stay null."""
    row = {"job_id": job_id}
    for name, value in leaves.items():
        node = row
        for struct_name in LEAF_BY_NAME[name].path.split(".")[:-1]:
            node = node.setdefault(struct_name, {})
        node[name] = value
    return row


def arrow_table(schema, rows):
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(SCHEMAS[schema] if isinstance(schema, str) else schema),
    )


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts, given a schema or table name. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_file(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def write_dataset(data_dir, **tables):
    """Write a dataset with the given rows, leaving all other tables empty."""
    for name in SCHEMAS:
        write_file(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _normalise_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def assert_rows(df, expected_rows):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(_normalise_value, df.collect()))
    expected = Counter(map(_normalise_value, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}; missing: {list(expected - actual)[:3]}"


def assert_matches_sql(df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert df.columns == columns
    assert_rows(df, rows)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(path_part, occurrence=1):
    """Inject a crash before the nth move or write to a path containing `path_part` and assert that the job fails."""
    matching_calls = []

    def inject_crash(operation, path_arg_index):
        def wrapper(fs, *args):
            if path_part in args[path_arg_index]:
                matching_calls.append(args)
                if len(matching_calls) == occurrence:
                    raise SimulatedCrash("stopped by the test")
            return operation(fs, *args)

        return wrapper

    with (
        mock.patch.object(FileSystem, "move", inject_crash(FileSystem.move, 1)),
        mock.patch.object(
            FileSystem, "write_text", inject_crash(FileSystem.write_text, 0)
        ),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
