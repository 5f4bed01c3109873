"""Pre-tokenization that exactly matches a lower-casing BPE tokenizer with end-of-word suffixes."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from filmlake.llm.batches import interleave, build_list_array
from filmlake.llm.merges import bytes_to_unicode

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Visible Latin characters are already in NFC, and their case and character class are stable across
# Unicode versions. "<" is excluded because special tokens start with it.
_PLAIN_TEXT_PATTERN = r"^[!-;=-~\x{A1}-\x{24F}]+$"
# This byte never occurs in valid UTF-8, so it can safely mark a word as a special token.
SPECIAL_TOKEN_MARKER = b"\xff"


class WordSplitter:
    """Splits chunks of text into words. Chunks are delimited by ASCII whitespace, which no word or special token spans."""

    def __init__(self, config: dict):
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens = config["added_tokens"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step["type"] for step in pre_tokenizers] != ["Split", "ByteLevel"]
            or not pre_tokenizers[0]["invert"]
            or any(
                token["normalized"] or token["single_word"] for token in added_tokens
            )
            or not all(
                regex.fullmatch(r"<\S+", token["content"]) for token in added_tokens
            )
        ):
            raise ValueError(
                "expected a tokenizer that composes, lower-cases and keeps the matches of one pattern"
            )
        self._pattern = regex.compile(f"\n|{pre_tokenizers[0]['pattern']['Regex']}")
        self._special = regex.compile(
            r"(\L<tokens>)",
            tokens=[token["content"] for token in added_tokens] or ["\n"],
        )
        self._bytes = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._front = Tokenizer.from_str(json.dumps(config | empty_model_config))

    def split(self, chunks: pa.StringArray) -> pa.ListArray:
        """Return each chunk's words as UTF-8 bytes, prefixing special tokens with ``SPECIAL_TOKEN_MARKER``."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_TEXT_PATTERN).to_numpy(
            zero_copy_only=False
        )
        fallback_words = pa.array(
            map(self._split_any, chunks.filter(~is_plain).to_pylist()),
            pa.list_(pa.binary()),
        )
        return interleave(
            is_plain, self._split_plain(chunks.filter(is_plain)), fallback_words
        )

    def _split_plain(self, chunks: pa.StringArray) -> pa.ListArray:
        """Split plain Latin chunks in a single regex pass by joining them with newlines."""
        text = (
            pc.binary_join(build_list_array(chunks, np.array([0, len(chunks)])), "\n")[
                0
            ]
            .as_py()
            .lower()
        )
        matches = pa.array(
            self._pattern.findall(text + "\n" if text else ""), pa.string()
        )
        is_newline = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(is_newline) - np.arange(len(chunks))
        return build_list_array(
            matches.filter(~is_newline).cast(pa.binary()), np.append(0, end_offsets)
        )

    def _split_any(self, chunk: str) -> list[bytes]:
        """Split any chunk with the tokenizer's own normalizer and pre-tokenizer, whose Unicode tables are authoritative."""
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
                continue
            pre_tokens = self._front.pre_tokenizer.pre_tokenize_str(
                self._front.normalizer.normalize_str(part)
            )
            words += [
                word.translate(self._bytes).encode("latin-1") for word, _ in pre_tokens
            ]
        return words
