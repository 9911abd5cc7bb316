"""Test the word-caching encoder and the ORC token store."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc as orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import tokens
from jobsift.llm.token_store import OrcLayout, TokenStore, stored_token_report
from jobsift.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    crc32,
    documents,
    generate_text,
    token_ids,
    tokenizer,
)
from tests.support import assert_rows, table_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1f",
    "a",
    "the",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "é",
    "🙂",
    "<|endoftext|>",
    "<",
]


def load(name):
    return Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8"))


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.fixture(scope="module")
def encoder():
    return load(DEFAULT_TOKENIZER)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts, end_id=0) == list(map(token_ids, texts))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_encode_decode_round_trip(encoder, texts):
    assert (
        encoder.decode(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decode_rejects_split_multibyte_character(encoder):
    ids, _ = encoder.encode(pa.array(["🙂"]))
    with pytest.raises(pa.ArrowInvalid):
        encoder.decode(ids, np.array([0, 1, len(ids)]))


def test_encoding_is_correct_after_cache_overflow(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "WORD_CACHE_BYTES", 5000)
    for text in (generate_text(seed, 100) for seed in range(8)):
        assert encode_texts(encoder, [text], end_id=0) == [token_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = ["It's  A test, really.", "", generate_text(1, 50)]
    assert encode_texts(load(name), texts) == [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_report_matches_tokenizer(spark, sample_dir):
    tokenized_docs = sorted(
        (row["doc_id"], token_ids(row["text"]))
        for row in table_rows(sample_dir, "documents")
    )
    start_offsets = accumulate(
        (len(doc_tokens) for _, doc_tokens in tokenized_docs), initial=0
    )
    expected = [
        (doc_id, start, len(doc_tokens), crc32(doc_tokens))
        for (doc_id, doc_tokens), start in zip(tokenized_docs, start_offsets)
    ]
    assert_rows(stored_token_report(spark, sample_dir), expected)


def test_stores_edge_case_rows_in_order_with_contiguous_offsets(spark, tmp_path):
    store = TokenStore(spark, tmp_path).write(
        documents(spark, EDGE_CASE_ROWS, CONFLICTING_COLUMNS)
    )
    assert_rows(
        store.read().select("doc_id", "token_ids"),
        [(doc_id, token_ids(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    stored_rows = sorted(store.read().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.token_ids) for row in stored_rows[:-1]), initial=0)
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        TokenStore(spark, tmp_path).write(documents(spark, [])).read().collect() == []
    )


def count_scanned_rows(df):
    """Run the query and return the number of rows decoded by its ORC scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_orc_stripes_and_indexes_enable_row_group_pruning(spark, tmp_path):
    docs_df = spark.range(0, 40_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    layout = OrcLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4)
    store = TokenStore(spark, tmp_path).write(docs_df, layout=layout)
    files = [
        orc.ORCFile(path) for path in sorted(Path(store.shards_path).glob("*.orc"))
    ]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 40_000, 2))

    assert [row.doc_id for row in store.find([20_010, 20_011]).collect()] == [20_010]
    shards_df = spark.read.orc(store.shards_path)
    assert 0 < count_scanned_rows(shards_df.filter("doc_id = 20010")) <= 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(shards_df.filter("doc_id = 20011")) == 0
