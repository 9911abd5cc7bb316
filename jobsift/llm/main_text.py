"""Extract the main text of web pages by classifying each flat text block with a decision tree.

Spark ML trains the tree on a small table of labelled pages. Its few dozen nodes are serialised to the tasks, which
split, classify and reassemble each page within its partition, so neither pages nor blocks are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, length, zeroifnull

from jobsift.llm.batches import unflatten_lists, sizes_to_offsets, chunk_texts
from jobsift.llm.corpus import read_corpus_table, text_or_empty
from jobsift.llm.labelled_pages import generate_labelled_pages
from jobsift.llm.text_blocks import FEATURES, page_blocks
from jobsift.operators.parallel import repartition_if_small
from jobsift.sources.filesystem import literal_path
from jobsift.sources.workspace import materialise, new_scratch_path

# minInfoGain stops nearly pure leaves from splitting on noise. With this maxBins, Spark computes split thresholds from
# all rows rather than a sample for up to 65,536 blocks, so the tree doesn't depend on cluster size.
TREE_PARAMS = {
    "maxDepth": 10,
    "minInstancesPerNode": 10,
    "minInfoGain": 0.005,
    "maxBins": 256,
    "seed": 0,
}


@dataclass(frozen=True)
class BlockTree:
    """A decision tree stored as parallel arrays indexed by node. Node 0 is the root, and leaves have no children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    is_main: np.ndarray

    def classify(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each block is main text, given one row of features per block."""
        rows = np.arange(len(features))
        node = np.zeros(len(features), int)
        while (is_internal := self.left[node] >= 0).any():
            goes_left = features[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(
                is_internal,
                np.where(goes_left, self.left[node], self.right[node]),
                node,
            )
        return self.is_main[node]


def load_block_tree(spark: SparkSession, path: str) -> BlockTree:
    """Load a saved Spark ML decision tree trained on `FEATURES`."""
    threshold = zeroifnull(get("split.leftCategoriesOrThreshold", 0))
    columns = [
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        col("prediction") == 1,
    ]
    nodes = sorted(
        spark.read.parquet(literal_path(f"{path}/data")).select(*columns).collect()
    )
    return BlockTree(*map(np.array, list(zip(*nodes))[1:]))


def labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return `features` and `label` for each block in `html`, labelled 1 if its text is in `main_blocks`."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            (texts, features), main_blocks = page_blocks(page["html"] or ""), set(
                page["main_blocks"] or ()
            )
            rows = unflatten_lists(
                features.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
            )
            yield pa.record_batch(
                {
                    "features": rows,
                    "label": np.array([text in main_blocks for text in texts], float),
                }
            )

    return pages.select("html", "main_blocks").mapInArrow(
        label_partition, "features array<double>, label double"
    )


def train_block_tree(pages: DataFrame, path: str | None = None) -> BlockTree:
    """Train on all blocks of the labelled pages and save the model to `path` or a new shared scratch directory."""
    spark = pages.sparkSession
    path = path or new_scratch_path(spark, "block-tree")
    blocks = materialise(labelled_blocks(pages), "labelled-blocks").withColumn(
        "features", array_to_vector("features")
    )
    DecisionTreeClassifier(**TREE_PARAMS).fit(blocks).save(path)
    return load_block_tree(spark, path)


def predict_main_texts(pages: list[str], tree: BlockTree) -> list[str]:
    """Return the blocks classified as main text for each page, joined by spaces."""
    texts, features = zip(*map(page_blocks, pages))
    predictions = np.split(
        tree.classify(np.concatenate(features)),
        sizes_to_offsets(list(map(len, texts)))[1:-1],
    )
    return [
        " ".join(compress(blocks, is_main))
        for blocks, is_main in zip(texts, predictions)
    ]


def extract_main_text(pages: DataFrame, tree: BlockTree | None = None) -> DataFrame:
    """Replace `html` with the main `text` extracted from the whole page, keeping all rows and other columns.

    If `tree` is omitted, one is trained on the built-in labelled pages. Character references are decoded, and
    whitespace within a block is collapsed to a single space. Null, empty and boilerplate-only pages produce empty
    text. Malformed HTML is parsed on a best-effort basis. Rows are processed independently, so null and duplicate
    IDs pass through. An existing `text` column is overwritten. Empty input produces an empty result.
    """
    tree = tree or train_block_tree(generate_labelled_pages(pages.sparkSession))

    @arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        chunks = [
            pa.array(predict_main_texts(html[rows].to_pylist(), tree), pa.string())
            for rows in chunk_texts(html)
        ]
        return pa.concat_arrays(chunks)

    return pages.withColumn("text", extract_text(text_or_empty("html"))).drop("html")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text and its length for every page in the corpus."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
