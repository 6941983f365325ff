"""Batch encoding of texts to token ids using a `tokenizers` definition file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from slatewright.llm.arrays import binary_array, byte_lengths, flatten_bytes

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Never occurs inside a word: texts are split after any newline followed by a visible character.
WORD_SEPARATOR = "\n|\n"
# Longer words fall back to `tokenizers`, whose time and stack use are not quadratic in word length.
MAX_WORD_LENGTH = 1000
WORDS_AT_ONCE = 1 << 15
ID_LIST_TYPE = pa.list_(pa.uint32())

Encoded = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Batch equivalent of `Tokenizer.encode` without added special tokens, truncation or padding.

    Tokens in a plain byte-level BPE never cross a word boundary, so each distinct word in a batch
    is encoded only once, using `tiktoken` with the same merges. This is over ten times faster than
    encoding whole texts, which is the fallback for all other tokenizers.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._by_words = None
        if _is_plain_byte_level(config):
            vocabulary = config["model"]["vocab"]
            self._gap = max([*vocabulary.values(), *self._added.values()]) + 1
            self._by_words = tiktoken.Encoding(
                "words",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=_build_merge_ranks(vocabulary, self._added),
                special_tokens={**self._added, WORD_SEPARATOR: self._gap},
            )

    def __call__(self, texts: pa.Array) -> Encoded:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        return next(self.in_parts([texts]))

    def in_parts(self, batches: list[pa.Array]) -> Iterator[Encoded]:
        """Encode each batch in order, reusing word encodings across batches."""
        if self._by_words:
            yield from self._by_distinct_words(batches)
            return
        for texts in batches:
            ids = self._encode_whole(texts.fill_null("").to_pylist())
            yield ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _by_distinct_words(self, batches: list[pa.Array]) -> Iterator[Encoded]:
        words, word_offsets = zip(*map(self._split, batches))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        distinct = words.dictionary.cast(pa.string())
        starts = range(0, len(distinct) + 1, WORDS_AT_ONCE)
        slices = (distinct.slice(start, WORDS_AT_ONCE) for start in starts)
        encoded_words = pa.concat_arrays(map(self._encode_words, slices))
        remaining = words.indices
        for offsets in word_offsets:
            ids = encoded_words.take(remaining[: offsets[-1]])
            remaining = remaining[offsets[-1] :]
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(
                np.int64
            )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and per-text offsets into it."""
        data, offsets = flatten_bytes(texts)
        boundaries = self._word_starts(data, offsets)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets where the tokenizer always splits, regardless of context."""
        visible = np.arange(256) > ord(" ")
        visible[
            [*MULTIBYTE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        current_byte, next_byte = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # Trailing whitespace must not be treated as preceding the next text's first word.
        before_word = visible[next_byte] & ~is_boundary[1:-1]
        newline = before_word & (current_byte == ord("\n"))
        is_boundary[:-2] |= newline | before_word & (current_byte == ord(" "))
        after_word = (current_byte - np.uint8(ord("a")) < 26) & np.isin(
            next_byte, list(b".,"), kind="sort"
        )
        is_boundary[1:-1] |= newline | after_word
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = byte_lengths(words) > MAX_WORD_LENGTH
        joined = WORD_SEPARATOR.join(["", *words.filter(~is_long).to_pylist(), ""])
        ids = self._by_words.encode_to_numpy(joined, allowed_special="all")
        separators = np.flatnonzero(ids == self._gap)
        short_ids = pa.ListArray.from_arrays(
            separators - np.arange(len(separators)), np.delete(ids, separators)
        )
        all_ids = pa.concat_arrays(
            [short_ids, self._encode_whole(words.filter(is_long).to_pylist())]
        )
        return all_ids.take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            [np.array(token_ids, np.uint32) for token_ids in ids], ID_LIST_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE that only splits and merges, with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    ):
        return False
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<[^\s.,<>]+>", token["content"]):
            return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _build_merge_ranks(
    vocabulary: dict[str, int], added_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Map raw token bytes to ranks. Unprintable bytes are stored as code points from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable)}
    regular_tokens = (
        (token, rank) for token, rank in vocabulary.items() if token not in added_tokens
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens
    }
