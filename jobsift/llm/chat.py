"""Encode conversations as prefix trees for fine-tuning.

Conversations with a common prefix of turns are merged, and the tokens of a shared turn are stored once. Each tree is
one training example: turns are stored depth-first, each token keeps its position id from its own conversation,
and each turn lists the token intervals of its ancestors, which it may attend to along with its own earlier tokens.

Sorting the conversations by their turns puts them in depth-first order, so trees are built in one streaming pass.
The sort spreads a skewed prefix across many tasks. Tree size is capped, so shared turns may repeat across trees.
A conversation with a unique first turn forms its own tree and bypasses the sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    octet_length,
    rank,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobsift.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    flatten_lists,
    chunk_by_size,
)
from jobsift.llm.corpus import text_or_empty
from jobsift.llm.tokens import Encoder, broadcast_encoder
from jobsift.operators.parallel import lookup
from jobsift.sources.workspace import materialise

MAX_TREE_TOKENS = 8192
TRAINED_ROLE = "assistant"
# Chat template for one turn: OPENING role SEPARATOR text CLOSING.
OPENING = "<turn>"
SEPARATOR = "<text>"
CLOSING = "</turn>\n"
# Matches a backslash, or the first character of a control string or tokenizer special token.
ESCAPE_PATTERN = r"\\|<(?=/?turn>|text>|\|)"

INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
NODE_FIELDS = INTERVAL_FIELDS | {
    "parent": pa.int32(),
    "ancestors": pa.list_(pa.struct(INTERVAL_FIELDS)),
    "conv_ids": pa.list_(pa.int64()),
}
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(NODE_FIELDS)),
    }
)
PATH_SCHEMA = pa.schema(
    {
        "conv_ids": pa.list_(pa.int64()),
        "formatted": pa.string(),
        "under_loss": pa.string(),
    }
)


def escape_control_strings(text: Column) -> Column:
    """Escape the text by doubling backslashes and inserting one into each control string, as in `<\\/turn>`."""
    may_need_escaping = text.contains("<") | text.contains("\\")
    return when(
        may_need_escaping, regexp_replace(text, ESCAPE_PATTERN, r"$0\\")
    ).otherwise(text)


def unescape_control_strings(text: Column) -> Column:
    return when(text.contains("\\"), regexp_replace(text, r"\\(.)", "$1")).otherwise(
        text
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        head, text = (substring_index(turn, SEPARATOR, side) for side in (1, -1))
        return struct(
            unescape_control_strings(substring_index(head, OPENING, -1)),
            unescape_control_strings(text),
        )

    turns = array_remove(split(formatted, CLOSING), "")
    return transform(turns, parse_turn).cast(
        "array<struct<role: string, text: string>>"
    )


@dataclass
class _Node:
    """A prefix tree node holding one tokenised turn."""

    ids: np.ndarray
    loss: np.ndarray
    number: int = 0
    start: int = 0
    position: int = 0
    parent: int | None = None
    ancestors: tuple[tuple[int, int], ...] = ()
    conv_ids: list[int | None] = field(default_factory=list)

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    @property
    def positions(self) -> np.ndarray:
        return self.position + np.arange(len(self.ids), dtype=np.int32)

    def hang_under(self, parent: "_Node") -> None:
        self.parent, self.position = parent.number, parent.position + len(parent.ids)
        if parent.ancestors and parent.ancestors[-1][1] == parent.start:
            self.ancestors = (
                *parent.ancestors[:-1],
                (parent.ancestors[-1][0], parent.end),
            )
        else:
            self.ancestors = (*parent.ancestors, (parent.start, parent.end))


class _PrefixTree:
    """A prefix tree of conversations, which must be added in depth-first order."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self._path: list[_Node] = []
        self._conversations = 0

    def add(self, conv_id: int | None, turns: list[_Node], limit: int) -> bool:
        """Add a conversation. A non-empty tree returns False if no prefix is shared or `limit` would be exceeded."""
        pairs = list(zip(self._path, turns))
        prefix_len = next(
            (
                i
                for i, (old, new) in enumerate(pairs)
                if not np.array_equal(old.ids, new.ids)
            ),
            len(pairs),
        )
        if self.nodes:
            new_tokens = sum(len(turn.ids) for turn in turns[prefix_len:])
            if (
                not prefix_len
                or new_tokens > max(limit - self.nodes[-1].end, 0)
                or self._conversations >= limit
            ):
                return False
        del self._path[prefix_len:]
        for turn in turns[prefix_len:]:
            if self.nodes:
                turn.number, turn.start = len(self.nodes), self.nodes[-1].end
                turn.hang_under(self._path[-1])
            self.nodes.append(turn)
            self._path.append(turn)
        self._path[-1].conv_ids.append(conv_id)
        self._conversations += 1
        return True

    def as_row(self) -> dict:
        return {
            "token_ids": np.concatenate([node.ids for node in self.nodes]),
            "position_ids": np.concatenate([node.positions for node in self.nodes]),
            "loss_mask": np.concatenate([node.loss for node in self.nodes]),
            "nodes": [
                {name: getattr(node, name) for name in NODE_FIELDS}
                for node in self.nodes
            ],
        }


def _encode_conversations(
    conversations: pa.Array, encoder: Encoder
) -> Iterator[list[_Node]]:
    """Yield the tokenised turns of each conversation.

    The head, body and closing tag are encoded separately so that no token crosses a loss mask boundary.
    """
    turns = conversations.flatten()
    parts = pa.concat_arrays(
        [
            turns.field("head"),
            turns.field("body"),
            pa.array([CLOSING], turns.field("head").type),
        ]
    )
    token_ids, offsets = encoder.encode(parts)
    *segments, closing = np.split(token_ids, offsets[1:-1])
    nodes = []
    for head, body, is_target in zip(
        segments, segments[len(turns) :], turns.field("trained").to_pylist()
    ):
        loss_mask = np.repeat(
            [False, is_target, False], [len(head), len(body), len(closing)]
        )
        nodes.append(_Node(np.concatenate([head, body, closing]), loss_mask))
    for start, end in pairwise(
        sizes_to_offsets(pc.list_value_length(conversations).to_numpy())
    ):
        yield nodes[start:end]


def _conversation_key() -> Column:
    """Wrap `conv_id` in a struct to make a null-safe join key."""
    return struct(col("conv_id").cast("long").alias("conv_id")).alias("key")


def _find_shared_prefix_keys(df: DataFrame) -> DataFrame:
    """Return the `key` of each conversation whose first-turn hash is not unique, including rows tied for first."""
    turn_order = struct(col("turn").isNull().alias("unnumbered"), "turn").alias("place")
    turns = df.select(
        _conversation_key(),
        turn_order,
        xxhash64(text_or_empty("role"), text_or_empty()).alias("opening"),
    )
    first_turns = turns.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("place"))
    ).where("rank = 1")
    first_turns = materialise(first_turns.select("key", "opening"), "openings")
    shared_hashes = (
        first_turns.groupBy("opening").count().where(col("count") > 1).select("opening")
    )
    return materialise(
        lookup(first_turns, shared_hashes, "opening", "left_semi").select("key"),
        "shared-openings",
    )


def _split_by_shared_prefix(df: DataFrame) -> list[DataFrame]:
    """Split conversations into those with a unique first turn and the rest, which are sorted depth-first.

    Both DataFrames have `conv_id`, the formatted `turns` and their `size` in bytes.
    """
    turn_struct = struct(
        col("turn").isNull(),
        col("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def format_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(OPENING), escape_control_strings(turn["role"]), lit(SEPARATOR)
            ).alias("head"),
            escape_control_strings(turn["text"]).alias("body"),
            (turn["role"] == TRAINED_ROLE).alias("trained"),
        )

    conversations = df.groupBy(_conversation_key()).agg(
        transform(sort_array(collect_list(turn_struct)), format_turn).alias("turns"),
        F.sum(octet_length(text_or_empty()) + len(OPENING + SEPARATOR + CLOSING)).alias(
            "size"
        ),
    )
    shared_prefix_keys = _find_shared_prefix_keys(df)
    unique_df, shared_df = (
        conversations.join(shared_prefix_keys, "key", how)
        for how in ("left_anti", "left_semi")
    )
    shared_df = shared_df.orderBy(
        transform("turns", lambda turn: xxhash64(turn)), "key"
    )
    return [
        subset.select("key.conv_id", "turns", "size")
        for subset in (unique_df, shared_df)
    ]


def build_prefix_trees(
    df: DataFrame, max_tokens: int = MAX_TREE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Build prefix trees, one per output row, from rows with `conv_id`, `turn`, `role` and `text`.

    Each tree has `token_ids`, `position_ids`, a `loss_mask` over the assistant's text, and `nodes`. A node holds a
    turn's token interval, its `parent`, the intervals of its `ancestors`, and the `conv_ids` that end there.
    `max_tokens` caps both the tokens and the conversations per tree. A longer conversation gets its own tree and is
    never truncated, so, like a document, it must fit in a single task's memory.

    Null `text` and `role` are treated as empty strings. Turns sort nulls last, with ties broken by role and then
    text. Duplicate rows become separate turns. Rows with a null id form one conversation. Empty input yields no trees.
    """
    encoder = broadcast_encoder(df.sparkSession, tokenizer_file)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _PrefixTree()
        for batch in batches:
            for chunk in chunk_by_size(batch["size"].to_numpy(), CHUNK_BYTES):
                completed_trees = []
                conversations = _encode_conversations(
                    batch["turns"][chunk], encoder.value
                )
                for conv_id, turns in zip(
                    batch["conv_id"][chunk].to_pylist(), conversations
                ):
                    while not tree.add(conv_id, turns, max_tokens):
                        completed_trees.append(tree.as_row())
                        tree = _PrefixTree()
                yield pa.RecordBatch.from_pylist(completed_trees, TREE_SCHEMA)
        if tree.nodes:
            yield pa.RecordBatch.from_pylist([tree.as_row()], TREE_SCHEMA)

    singleton_trees, merged_trees = (
        subset.mapInArrow(build_trees, from_arrow_schema(TREE_SCHEMA))
        for subset in _split_by_shared_prefix(df)
    )
    return singleton_trees.union(merged_trees)


def _decode_paths(trees: pa.RecordBatch, encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Decode the path from the root to each node where a conversation ends.

    Results are yielded in chunks because the expanded paths can be much larger than their tree.
    """
    token_ids, tree_offsets = flatten_lists(trees["token_ids"])
    loss_mask = trees["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    nodes = trees["nodes"].flatten()
    is_terminal = pc.list_value_length(nodes.field("conv_ids")).to_numpy() > 0
    base_offsets = np.repeat(
        tree_offsets[:-1], pc.list_value_length(trees["nodes"]).to_numpy()
    )[is_terminal]
    terminal_nodes = nodes.filter(is_terminal)
    paths = [
        [(span["start"], span["end"]) for span in [*node["ancestors"], node]]
        for node in terminal_nodes.to_pylist()
    ]
    path_lengths = np.array([sum(end - start for start, end in path) for path in paths])
    for chunk in chunk_by_size(4 * path_lengths, CHUNK_BYTES):
        indices = np.concatenate(
            [np.arange(*interval) for path in paths[chunk] for interval in path]
        )
        indices += np.repeat(base_offsets[chunk], path_lengths[chunk])
        offsets = sizes_to_offsets(path_lengths[chunk])
        is_target = loss_mask[indices]
        texts = encoder.decode(token_ids[indices], offsets), encoder.decode(
            token_ids[indices[is_target]], sizes_to_offsets(is_target)[offsets]
        )
        yield pa.record_batch(
            [terminal_nodes.field("conv_ids")[chunk], *texts], schema=PATH_SCHEMA
        )


def read_conversations(
    trees: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Reconstruct each conversation from the tokens its last turn attends to.

    The result has the columns `conv_id`, `formatted`, `turns` and `loss_text`.
    """
    encoder = broadcast_encoder(trees.sparkSession, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                4 * pc.list_value_length(batch["token_ids"]).to_numpy(), CHUNK_BYTES
            ):
                yield from _decode_paths(batch[chunk], encoder.value)

    decoded = trees.select("token_ids", "loss_mask", "nodes").mapInArrow(
        decode, from_arrow_schema(PATH_SCHEMA)
    )
    return decoded.select(
        explode("conv_ids").alias("conv_id"),
        "formatted",
        parse_turns(col("formatted")).alias("turns"),
        unescape_control_strings(col("under_loss")).alias("loss_text"),
    )


def chat_round_trip_report(df: DataFrame) -> DataFrame:
    """Materialise the input as prefix trees, read it back and report each conversation's sizes and checksums."""
    conversations = read_conversations(
        materialise(build_prefix_trees(df), "chat-trees")
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
