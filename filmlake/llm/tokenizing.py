"""Tokenizer file loading and a caching ``tokenizers`` wrapper that encodes each distinct word once."""

from __future__ import annotations

import json
import os
import string
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from filmlake.llm.batches import (
    pack_binary_array,
    flatten_bytes,
    concat_lists,
    build_list_array,
    lengths_to_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 48 * 2**20

_WORDS_PER_CALL = 500
_PUNCTUATION = ".,;:!?\n"
# UTF-8 lead bytes of all whitespace characters, plus the ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file as a JSON string. Paths without a URI scheme are local to the driver; executors need no copy."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class CachedTokenizer:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    A byte-level tokenizer never merges across the boundaries set by its pre-tokenizer regex. Texts are
    split at guaranteed boundaries, and each distinct word is encoded once. The cache is cleared when it
    exceeds ``cache_bytes``. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._cuts_words = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._cuts_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], self._ids.type)
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_boundaries(data)
        # Clear any boundary at a text's last byte, since its lookahead read the first byte of the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return concat_lists(
            self._encode_words(pack_binary_array(data, boundaries)),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_unseen(dict_encoded.dictionary[num_cached:])]
        )
        self._words = dict_encoded.dictionary
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_unseen(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode uncached words as pre-tokenized input, then recover word boundaries from the token byte lengths."""
        id_chunks = [np.empty(0, np.int32)]
        for word_batch in batched(words.cast(pa.string()).to_pylist(), _WORDS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return build_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the number of text bytes each byte-level token represents, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the default regex and no added token spans a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"][0] != "<"
            or set(token["content"]) & {" ", *_PUNCTUATION}
            for token in config["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex always starts a word, regardless of wider context.

    These are a space before a visible character, a punctuation mark or newline after an ASCII
    letter, and a visible character after a single newline. "<" does not count as visible because
    it may start an added token, which the regex sees as the end of the text.
    """
    letter_flag = 1
    punctuation_flag = 2
    visible_flag = 4
    flag_table = np.full(256, visible_flag, np.uint8)
    flag_table[[*_WHITESPACE_LEAD_BYTES, ord("<")]] = 0
    flag_table[list(string.ascii_letters.encode())] |= letter_flag
    flag_table[list(_PUNCTUATION.encode())] |= punctuation_flag
    flags = np.frombuffer(data.tobytes().translate(flag_table.tobytes()), np.uint8)
    is_visible = flags >= visible_flag

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= (flags[:-1] & letter_flag > 0) & (
        flags[1:] & punctuation_flag > 0
    )
    is_boundary[2:-1] |= (
        is_visible[:-2]
        & (data[:-2] < 0x80)
        & (data[1:-1] == ord("\n"))
        & is_visible[2:]
    )
    return is_boundary
