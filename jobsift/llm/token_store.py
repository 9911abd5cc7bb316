"""Store a tokenised corpus as ORC files sorted by document id.

Each row holds one document's token ids as an integer array, which ORC stores with integer run-length encoding
(RLE v2). Files are split into stripes that tasks read independently. Each stripe has min/max statistics and a
Bloom filter per row group, so a lookup by `doc_id` skips non-matching row groups without decoding them.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    count,
    size,
    spark_partition_id,
    xxhash64,
)

from jobsift.llm.batches import unflatten_lists, flatten_lists, chunk_texts
from jobsift.llm.corpus import read_corpus_table, text_or_empty
from jobsift.llm.tokens import END_ID, broadcast_encoder
from jobsift.sources.filesystem import literal_path
from jobsift.sources.workspace import new_scratch_path

ENCODED_SCHEMA = "doc_id long, start_in_shard long, token_ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of input splits and data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


class TokenStore:
    """A directory with ORC files under `shards` and one metadata row per shard under `manifest`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.shards_path = f"{path}/shards"
        self.manifest_path = f"{path}/manifest"

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str | None = None,
        end_id: int = END_ID,
        layout: OrcLayout = OrcLayout(),
    ) -> "TokenStore":
        """Tokenise each document in full, append `end_id`, and write the result. The store must not exist yet.

        A null or empty text is encoded as just `end_id`. Rows are not deduplicated. Rows with the same id are
        sorted by a hash of their text, and null ids sort last. Empty input produces an empty store. The manifest
        is written last, so a partially written store can't be read.
        """
        encoder = broadcast_encoder(self._spark, tokenizer_file)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                for chunk in chunk_texts(batch["text"]):
                    ids, offsets = encoder.value.encode(batch["text"][chunk], end_id)
                    columns = [
                        batch["doc_id"][chunk],
                        tokens_written + offsets[:-1],
                        unflatten_lists(ids, offsets),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start_in_shard", "token_ids"]
                    )
                    tokens_written += len(ids)

        # Sort before encoding: text is smaller than its token ids, and the sort's sampling pass would encode it twice.
        texts = documents.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        sorted_texts = texts.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        shards = sorted_texts.mapInArrow(encode_shard, ENCODED_SCHEMA).withColumn(
            "shard", spark_partition_id()
        )
        shards.withColumn("n_tokens", size("token_ids")).write.options(
            **layout.options()
        ).orc(self.shards_path)
        self._write_manifest()
        return self

    def manifest(self) -> DataFrame:
        """Return each shard's doc_id range, document count, token count and starting token offset."""
        return self._spark.read.parquet(literal_path(self.manifest_path))

    def read(self) -> DataFrame:
        """Return `doc_id`, `start` (the document's global token offset) and `token_ids`."""
        # Safe to broadcast: the manifest has one row per write task.
        shard_offsets = broadcast(self.manifest().select("shard", "shard_start"))
        start = (col("shard_start") + col("start_in_shard")).alias("start")
        return (
            self._shards()
            .join(shard_offsets, "shard")
            .select("doc_id", start, "token_ids")
        )

    def find(self, doc_ids: Sequence[int]) -> DataFrame:
        """Like `read`, but filtered to `doc_ids`, using the row index and Bloom filters to skip row groups."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def _shards(self) -> DataFrame:
        schema = f"{ENCODED_SCHEMA}, shard int, n_tokens int"
        return self._spark.read.schema(schema).orc(literal_path(self.shards_path))

    def _write_manifest(self) -> None:
        shard_stats = (
            self._shards()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shard_stats.withColumn("shard_start", shard_start).write.parquet(
            self.manifest_path
        )


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(token_ids)
    return pa.array(
        [zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)],
        pa.int64(),
    )


def stored_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a new token store, read it back, and report each document's offset, length and CRC-32."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens")).write(
        read_corpus_table(spark, data_dir, "documents")
    )
    return store.read().select(
        "doc_id",
        "start",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_compute_checksums, "long")("token_ids").alias("ids_crc32"),
    )
