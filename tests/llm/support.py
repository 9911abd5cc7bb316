"""Small corpora and helpers for testing the corpus operators. All text is synthetic."""

import os
import random
import struct
import zlib
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from jobsift.llm.tokens import DEFAULT_TOKENIZER

SYLLABLES = "ba be do fi gu ha ke lo mi nu or pa qui ra se ti um va wo zé".split()
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "key_",
    "document",
    "measured",
    "failures",
    "n_words",
    "fingerprint",
    "group",
    "length",
    "size",
    "start",
    "piece",
    "piece_id",
    "shard",
    "terms",
    "secrets",
    "row_id",
    "pattern",
    "kind",
    "digest",
    "licence",
    "scope",
    "col",
)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words, with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


LONG_TEXT = generate_text("long", 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (7, generate_text(7, 90)),
    (7, generate_text(77, 70)),
    (None, generate_text(8, 60)),
    (None, None),
    (
        -9,
        "Ünï çödé 漢字 🙂 no\u00a0break\u2028line <|endoftext|> it's  \n\n <|endoftext|>\x00 ends in a space ",
    ),
    (2**62, LONG_TEXT),
]


def documents(spark, rows, extra_columns=()):
    """Build a DataFrame from (doc_id, text) pairs, adding a constant column for each name in `extra_columns`."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns))


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text):
    """Return reference token ids from the `tokenizers` library, followed by the end-of-text id."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(df):
    assert not any(
        node in executed_plan(df)
        for node in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
