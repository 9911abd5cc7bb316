"""Tokenisation with the `tokenizers` library, using a per-worker cache to avoid re-encoding repeated words."""

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobsift.llm.batches import (
    unflatten_lists,
    from_utf8_buffer,
    sizes_to_offsets,
    flatten_lists,
    to_utf8_buffer,
)
from jobsift.llm.shipping import broadcast_model

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
# A worker evicts cache entries once the cached words and their token ids exceed this size.
WORD_CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 2048
# Possible leading bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an `Encoder` built from a file on the submitting machine, by default one in `$TOKENIZER_DIR`.

    The broadcast size depends only on that vocabulary file, not on the size of the corpus.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    with open(path, encoding="utf-8") as config_file:
        return broadcast_model(spark, Encoder(config_file.read()))


def _splits_at_words(config: dict) -> bool:
    """Check for plain byte-level BPE, which splits at the space before a word and the period or comma after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            set(" .,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _word_leads(config: dict) -> np.ndarray:
    """Return a mask by byte value: True if it is safe to split before a space followed by that byte."""
    is_word_start = np.ones(256, bool)
    is_word_start[
        WHITESPACE_LEAD_BYTES
        + [token["content"].encode()[0] for token in config["added_tokens"]]
    ] = False
    return is_word_start


def _token_bytes(config: dict) -> pa.Array:
    """Return the raw bytes of each token, indexed by token id.

    A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
    """
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token, token_id in config["model"]["vocab"].items():
        bytes_by_id.setdefault(
            token_id, token.translate(codepoint_to_byte).encode("latin-1", "replace")
        )
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


class Encoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Most words in a corpus are repeats. Texts are split at word boundaries the tokenizer would use anyway, so only
    cache misses go to the library and the rest is an array lookup. Tokenizers other than byte-level BPE bypass
    the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._by_words = _splits_at_words(config)
        if self._by_words:
            self._word_leads = _word_leads(config)
            self._token_bytes = _token_bytes(config)
            self._token_sizes = (
                pc.binary_length(self._token_bytes).to_numpy().astype(np.int32)
            )
        self._tokenizer = None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @property
    def tokenizer(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending `end_id` to each text if given."""
        ids, offsets = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the output of `encode` back to texts. Raises if a text's ids end in the middle of a character."""
        if self._by_words:
            data, token_offsets = to_utf8_buffer(self._token_bytes.take(ids))
            return (
                from_utf8_buffer(data, token_offsets[offsets])
                .cast(pa.large_binary())
                .cast(pa.string())
            )
        sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        return pa.array(
            self.tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return flatten_lists(pa.array(ids, pa.list_(pa.int32())))

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffer(texts)
        split_offsets = self._cuts(data, text_offsets)
        ids, word_offsets = flatten_lists(
            self._look_up(from_utf8_buffer(data, split_offsets))
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._word_leads[data[spaces + 1]]
        # A trailing space must not be treated as the prefix of the next text's first word.
        is_boundary[text_offsets - 1] = False
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation] = data[punctuation - 1] - ord("a") < 26
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        dict_encoded = words.dictionary_encode()
        # Build the hash table on this batch's words and probe it with the cache; the reverse costs far more to build.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, deriving boundaries from token byte lengths as `encode_batch_fast` omits offsets."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = np.array(
            self.tokenizer.encode_batch_fast([words.to_pylist()], **options)[0].ids,
            np.int32,
        )
        return unflatten_lists(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_sizes[ids]), to_utf8_buffer(words)[1]
            ),
        )
