"""Fast encoding with a byte-level BPE tokenizer: each distinct word in a batch is encoded only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barsmith.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_lists,
    split_at_byte_boundaries,
    get_byte_buffer,
)

_WORDS_PER_CALL = 512
# The ideographic space is the highest whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000


def read_tokenizer(path: str | Path) -> str:
    """Read a ``tokenizers`` JSON definition and validate that it uses GPT-2-style whitespace pre-tokenization."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    spans_spaces = any(
        tok["lstrip"] or tok["rstrip"] or " " in tok["content"]
        for tok in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or not splits_words
        or pre_tokenizer["add_prefix_space"]
        or spans_spaces
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


class WordEncoder:
    """Encoder that produces the same token IDs as ``tokenizers`` with ``add_special_tokens=False``.

    Special-token strings that appear in a text are still encoded as special tokens.

    The tokenizer never merges a non-whitespace character with a following space or line feed. Texts can
    therefore be split into words at those boundaries, and the words rejoined at such boundaries in any order.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[:, list(b" \n")] = True
        self._may_cut[
            [
                char.encode()[-1]
                for char in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
                if char.isspace()
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        words, offsets = split_at_byte_boundaries(texts, self._may_cut)
        dict_array = words.dictionary_encode()
        return concat_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in concatenated batches, then recover word boundaries from the token byte lengths."""
        data, offsets = get_byte_buffer(words)
        is_batch_boundary = np.ones(len(offsets), bool)
        is_batch_boundary[1:-1] = ~self._may_cut[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        strings = to_binary_array(
            data, offsets[is_batch_boundary], pa.string()
        ).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[0]
            for string in strings
        )
        token_ids = np.concatenate(
            [
                np.empty(0, np.uint32),
                *(np.array(enc.ids, np.uint32) for enc in encodings),
            ]
        )
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )
