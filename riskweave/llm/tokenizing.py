"""Text tokenisation with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from riskweave.llm.documents import to_text_rows
from riskweave.llm.ragged import to_binary_array, flatten
from riskweave.runtime import ship_package

# Element type of the binary token id columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 64 * 2**20
MAX_VOCABULARY_FILE_BYTES = 256 * 2**20

# Tokenizer steps that are known to process each word independently.
WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_LEVEL_PRE_TOKENIZERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
# The final UTF-8 byte of each non-ASCII whitespace character.
UNICODE_SPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
}


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that workers do not need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def sanitize_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return to_text_rows(docs).select("doc_id", make_valid_utf8("text").alias("text"))


class WordCache:
    """Encodes texts by splitting them at safe token boundaries and caching each word's ids.

    ``split_table[a, b]`` is true if splitting between bytes ``a`` and ``b`` leaves the token ids
    unchanged. ``encode_words`` only receives cache misses.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
    ) -> None:
        self._cuts = split_table.ravel()
        self._encode_words = encode_words
        self._known = self._encoded(pa.array([], pa.binary()))

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        content, text_offsets = flatten(batch)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        ids, offsets = flatten(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = self._encoded(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        lookup = pa.concat_tables([hits, misses]).combine_chunks()
        is_full = self._known.nbytes > CACHE_BYTES
        self._known = lookup if is_full else pa.concat_tables([self._known, misses])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encoded(self, words: pa.Array) -> pa.Table:
        ids, offsets = [], [0]
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for word_ids in self._encode_words(word_strings):
            ids += word_ids
            offsets.append(len(ids))
        return pa.table(
            {
                "word": words,
                "ids": to_binary_array(np.array(ids, TOKEN_ID_DTYPE), offsets),
            }
        )


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer without adding special tokens, padding or truncating."""

    WORDS_PER_CALL = 256

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._cache = WordCache(
            _build_safe_split_table(json.loads(definition)), self._encode_words
        )

    def encode(self, batch: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and text offsets, appending ``end_id`` to each text."""
        ids, offsets = self._cache.encode(batch)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), self.WORDS_PER_CALL):
            chunk = words[start : start + self.WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            ):
                yield encoding.ids


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the worker's shared encoder, so that its word cache is reused across tasks."""
    return TextEncoder(definition)


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Allow splits between a visible character and whitespace, or a letter and a period or comma.

    Unrecognised tokenizer configurations get no split points, so their texts are encoded whole.
    """
    split_table = np.zeros((256, 256), bool)
    if _is_word_splittable(definition):
        visible = [
            byte for byte in range(0x21, 0xC0) if byte not in UNICODE_SPACE_LAST_BYTES
        ]
        split_table[np.ix_(visible, list(b" \n"))] = True
        split_table[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
    for token in definition["added_tokens"]:
        token_bytes = list(token["content"].encode())
        split_table[token_bytes[:-1], token_bytes[1:]] = False
    return split_table


def _is_word_splittable(definition: dict) -> bool:
    def get_steps(name: str, sequence_key: str) -> list[dict]:
        steps = (
            definition[name].get(sequence_key, [definition[name]])
            if definition[name]
            else []
        )
        return [
            {key: step[key] for key in step if key != "trim_offsets"} for step in steps
        ]

    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(
            step in WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in WORD_LEVEL_PRE_TOKENIZERS
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in context_flags
        )
    )
