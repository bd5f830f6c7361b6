"""Batch tokenization with a `tokenizers` file that only needs to be readable on the driver."""

import json
import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mainstay.errors import InputError
from mainstay.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITE_SPACE_STARTS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# `tiktoken` can take quadratic time or overflow the stack on words much longer than this.
_LONG_WORD_BYTES = 2_000


def default_tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks. Return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    added_tokens = {token["content"]: token for token in config["added_tokens"]}
    spans_whitespace = (
        " " in text or token["lstrip"] or token["rstrip"]
        for text, token in added_tokens.items()
    )
    if any(
        [
            *options,
            *spans_whitespace,
            pre_tokenizer["add_prefix_space"],
            config["normalizer"],
        ]
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    # Byte-level vocabularies store visible Latin-1 bytes as is and map the rest to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }
    return (
        ranks
        if merge_ids == sorted(set(merge_ids)) and len(ranks) == 256 + len(merge_ids)
        else None
    )


class TextEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, backed by a broadcast tokenizer.

    A plain byte-level BPE never merges across the space before a word. For these tokenizers, each distinct word
    in a batch is encoded only once with `tiktoken`, which is several times faster and produces the same ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_json = Path(path or default_tokenizer_path()).read_text(
            encoding="utf-8"
        )
        config = json.loads(tokenizer_json)
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._source = spark.sparkContext.broadcast(tokenizer_json)
        self._ranks = spark.sparkContext.broadcast(_merge_ranks(config))

    def __getstate__(self) -> dict:
        return {name: vars(self)[name] for name in ("_added", "_source", "_ranks")}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._source.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The `tiktoken` encoding and the byte length of each token, indexed by id."""
        ranks = self._ranks.value
        vocab = ranks | self._added
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        return (
            tiktoken.Encoding(
                "file",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            ),
            lengths,
        )

    def token_texts(self) -> list[str]:
        """Return the decoded text of each token id."""
        return self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        )

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        if self._ranks.value:
            return self._encode_by_word(texts)
        return self._encode_plainly(texts.fill_null("").to_pylist())

    def _encode_plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _encode_distinct(
        self, words: ArrowColumn, first_word_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, splitting before each text's first word as it may lack a leading space.

        Words that are very long or contain a special token fall back to `tokenizers`.
        """
        (data, offsets), (bpe, token_lengths) = to_byte_buffer(words), self._merger
        use_fallback = np.diff(offsets) > _LONG_WORD_BYTES
        if self._added:
            special_regex = "|".join(re.escape(token.decode()) for token in self._added)
            use_fallback |= pc.match_substring_regex(
                words.cast("string"), special_regex
            ).to_numpy(zero_copy_only=False)
        boundaries = np.union1d(
            [*first_word_codes, len(words)],
            np.flatnonzero(use_fallback)[:, None] + [0, 1],
        )
        encoded_chunks = []
        for start, end in pairwise(boundaries):
            chunk = data[offsets[start] : offsets[end]].tobytes().decode()
            if use_fallback[start]:
                encoded_chunks.append(self._encode_plainly([chunk])[0])
            else:
                encoded_chunks.append(bpe.encode_to_numpy(chunk, disallowed_special=()))
        ids = np.concatenate(encoded_chunks)
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)

    def _encode_by_word(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        if not len(data):
            return np.empty(0, np.uint32), text_offsets
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = ~np.isin(
            data[spaces + 1],
            [*_WHITE_SPACE_STARTS, *(token[0] for token in self._added)],
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        first_words = np.searchsorted(word_offsets, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        codes = words.indices.to_numpy().astype(np.intp)
        ids, id_offsets = self._encode_distinct(
            words.dictionary, codes[first_words[first_words < len(codes)]]
        )
        token_counts = np.diff(id_offsets)[codes]
        return (
            ids[concat_ranges(id_offsets[codes], token_counts)],
            lengths_to_offsets(token_counts)[first_words],
        )
