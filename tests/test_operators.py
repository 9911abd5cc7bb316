"""Tests for operators and the query plan properties needed to scale to large tables."""

import re
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    explode,
    least,
    lit,
    lpad,
    row_number,
    sequence,
    unhex,
    when,
    xxhash64,
)

from jobsift.functions.numbers import divide_to_one_decimal
from jobsift.functions.text import has_text, collapse_whitespace
from jobsift.operators.parallel import lookup, filter_by_keys
from jobsift.operators.postings import count_rows_per_posting
from jobsift.operators.ranking import add_row_numbers
from jobsift.plans.dashboard.charts import get_top_items
from jobsift.plans.dashboard.figures import compute_latest_kpis
from jobsift.plans.dashboard.publish import build_standard_catalogue
from jobsift.plans.dashboard.snapshot import snapshot
from jobsift.plans.dashboard.views import build_posting_list
from jobsift.plans.vocabulary.sql import DICTIONARY_TAGS_SQL
from jobsift.plans.vocabulary.tagging import dictionary_tagging
from jobsift.sources.dataset import read_tables
from jobsift.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    label,
    posting,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def test_division_uses_exact_half_even_rounding(spark):
    pairs = [(n, d) for n in range(-45, 46) for d in (1, 3, 20, 40)] + [
        (15 * 10**16 + 1, 10**18),
        (1, 0),
    ]
    df = spark.createDataFrame(pairs, "n bigint, d bigint").withColumn(
        "q", divide_to_one_decimal(col("n"), col("d"))
    )
    assert_rows(
        df, [(n, d, float(round(Fraction(n, d), 1)) if d else None) for n, d in pairs]
    )


def test_whitespace_characters_match_unicode_definition(spark):
    chars = spark.range(0xD800).select(
        decode(unhex(lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("char")
    )
    assert chars.filter(
        has_text("char") != (collapse_whitespace("char") != "")
    ).isEmpty()
    assert chars.filter(~has_text("char")).count() == 25


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(3000).select(
        xxhash64("id").alias("id"), least(col("id") % 30, lit(10)).alias("group")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for group_cols in ([], ["group"]):
            window = Window.partitionBy(*group_cols)
            expected = df.select(
                "*", row_number().over(window.orderBy("id")), count("*").over(window)
            )
            assert_rows(add_row_numbers(df, ["id"], group_cols), expected.collect())


def test_lookup_enables_skew_join_optimization(spark, capsys):
    job_id = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("job_id")
    skewed_df = spark.range(40_000, numPartitions=8).select(
        job_id, xxhash64("id").alias("payload")
    )
    counts_df = count_rows_per_posting(skewed_df, "size")
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, NO_BROADCASTS | skew_settings):
        assert "skew=true" not in executed_plan(
            skewed_df.join(counts_df, "job_id"), capsys
        )
        for how in ("inner", "left", "left_semi", "left_anti"):
            assert "skew=true" in executed_plan(
                lookup(skewed_df, counts_df, "job_id", how), capsys
            )
        assert "skew=true" in executed_plan(
            filter_by_keys(skewed_df, counts_df, "job_id").groupBy("job_id").max(),
            capsys,
        )


def test_kpis_and_charts_avoid_join_fan_out(spark):
    def replicate_row(table, row):
        return make_dataframe(spark, table, [row]).withColumn(
            "copy", explode(sequence(lit(1), lit(100_000)))
        )

    staged = replicate_row(
        "staged_postings", posting("hot", company_name="Firm", workplace_type="Remote")
    )
    labels = replicate_row("posting_labels", label("hot", experience_years_min=2**62))
    assert_rows(
        compute_latest_kpis(staged, labels),
        [(10**10, 1, float(2**62), None, None, 100.0, "2025-03-01")],
    )
    assert_rows(
        get_top_items(staged, labels, build_standard_catalogue(spark)).select(
            "item", "frequency"
        ),
        [("Firm", 10**10)],
    )


def test_posting_list_prunes_partitions_and_text_columns(
    spark, awkward_dir, tmp_path, capsys
):
    staged, labels = read_tables(
        spark, awkward_dir, "staged_postings", "posting_labels"
    )
    staging = Warehouse(spark, tmp_path).staging.open()
    staging.append(staged)
    plan = executed_plan(build_posting_list(snapshot(staging.read(), labels)), capsys)
    assert re.search(r"PartitionFilters: .*ingestion_date#\d+ = Subquery", plan)
    assert not re.search(r"ReadSchema: .*(job_description|job_summary)", plan)


def test_charts_apply_partial_top_n_limit_before_ranking(spark, awkward_dir, capsys):
    tables = read_tables(
        spark, awkward_dir, "staged_postings", "posting_labels", "chart_catalogue"
    )
    assert re.search(
        r"row_number\(\), 15, Partial", executed_plan(get_top_items(*tables), capsys)
    )


def test_tagging_works_with_auto_broadcast_disabled(spark, awkward_dir):
    with configured(spark, NO_BROADCASTS):
        assert_matches_sql(
            dictionary_tagging(spark, awkward_dir), awkward_dir, DICTIONARY_TAGS_SQL
        )
