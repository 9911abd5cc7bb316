"""Test the corpus pipeline stages end to end. The texts and the password are synthetic."""

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    crc32,
    documents,
    generate_text,
    token_ids,
)
from tests.support import assert_rows

ITEM = generate_text("item", 30)
WITH_SECRET = (53, f"{generate_text(53, 80)} password=example-only")
REDACTED = (53, f"{generate_text(53, 80)} [REDACTED]")
COPY = (51, generate_text(6, 80).replace(" ", "  "))
LEAK = (52, f"{generate_text(52, 80)} {ITEM}")
CLEAN = [
    (6, generate_text(6, 80)),
    (7, generate_text(7, 90)),
    (7, generate_text(77, 70)),
    (None, generate_text(8, 60)),
    (2**62, LONG_TEXT),
]


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows, CONFLICTING_COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    documents(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, (50, generate_text(50, 80).upper()), COPY, LEAK, WITH_SECRET],
    )
    expected_by_stage = [
        [*CLEAN, CLEAN[0], COPY, LEAK, WITH_SECRET],
        [*CLEAN, LEAK, WITH_SECRET],
        [*CLEAN, WITH_SECRET],
        [*CLEAN, REDACTED],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, stage), expected_rows in zip(
        cleaning_stages, expected_by_stage, strict=True
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        assert_rows(docs_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows])
    chunks = pack(spark, docs_df, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(token_ids(text)) for _, text in expected_by_stage[-1]
    )
    assert [chunk.ids_crc32 for chunk in chunks if chunk.doc_id == 53] == [
        crc32(token_ids(REDACTED[1]))
    ]


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
