"""Test the token store and BPE codec against the tokenizers library, using synthetic edge-case texts."""

import hashlib
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filmlake.llm.bpe import BpeCodec
from filmlake.llm.grammar import Grammar
from filmlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from filmlake.llm.token_store import read_documents, read_range, write_token_store
from filmlake.llm.tokenizing import CachedTokenizer, resolve_tokenizer_path
from filmlake.llm.transducer import Lexicon, compile_lexicon
from filmlake.llm.word_splitting import WordSplitter
from filmlake.operators.bounded import create_local_df
from tests.llm.corpora import documents, make_edge_case_rows, has_same_rows


def make_edge_case_texts(count=3000):
    rng = random.Random(0)
    fragments = [
        *"aZé.,!?:;'\n\n\t\r  19<|>",
        *"\x00\x1c\x85\xa0 　́İΣж한½🎬\U00010d50",
    ]
    fragments += [
        "'s",
        "'LL",
        " the",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "하",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]
    latin_text = " ".join(
        f"A{chr(codepoint)}b {chr(codepoint) * 2}" for codepoint in range(0x21, 0x260)
    )
    return [
        *texts,
        latin_text,
        "a" * 5001,
        "=" * 49,
        "".join(rng.choices("thesaurus", k=4000)),
    ]


def reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([text or "" for text in texts], False, False)
    return [encoding.ids for encoding in encodings]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "name, cache_bytes",
    [(BYTE_TOKENIZER, 10**8), (BYTE_TOKENIZER, 0), (WORD_TOKENIZER, 10**8)],
)
def test_per_word_encoding_matches_full_text_encoding(name, cache_bytes):
    texts = make_edge_case_texts(20_000)
    tokenizer = CachedTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(), cache_bytes
    )
    actual = [
        ids
        for batch in (texts[:500], [""], texts[500:])
        for ids in tokenizer.encode(pa.array(batch)).to_pylist()
    ]
    assert actual == reference_token_ids(name, [*texts[:500], "", *texts[500:]])


@pytest.mark.parametrize("alphabet", [2, 300, 100_000])
@pytest.mark.parametrize("size", [0, 1, 3, 9, 30_000])
def test_grammar_decodes_full_sequence_and_ranges(alphabet, size):
    rng = np.random.default_rng(size)
    ids = np.repeat(
        alphabet - 1 - rng.zipf(1.3, size) % alphabet, rng.integers(1, 4, size)
    )[:size]
    grammar = Grammar.compress(ids, alphabet)
    assert grammar.expand().tolist() == ids.tolist()
    for start, stop in np.sort(rng.integers(0, size + 1, (30, 2))):
        assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()
    assert size < 100 or len(grammar.sequence) + grammar.rules.size < 0.8 * size


def test_grammar_builds_nested_rules():
    grammar = Grammar.compress(np.tile([1, 2, 3, 4], 1024), 5, rounds=12)
    assert (
        len(grammar.sequence) < 16
        and grammar.lengths.max() >= 512
        and grammar.rules.max() >= 5
    )


def test_token_store_reads_documents_and_token_ranges(spark, tmp_path):
    rows = make_edge_case_rows()
    path = str(tmp_path / "store")
    write_token_store(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
        5_000,
        part_bytes=100_000,
    )
    actual = sorted(read_documents(spark, path).collect(), key=lambda row: row.start)
    encoded = [
        [*ids, 2]
        for ids in reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(pack_token_ids(ids)), ids)
        for (doc_id, _), ids in zip(rows, encoded)
    ]
    assert has_same_rows([(row.doc_id, *row[2:]) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()

    token_stream = [token for row in actual for token in row.ids]
    for start, stop in [
        (0, 1),
        (777, 150_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
    ]:
        chunks = sorted(read_range(spark, path, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:stop
        ]
    expected_subset = [tuple(row) for row in actual[2:] if 100 <= row.doc_id <= 900]
    assert expected_subset and has_same_rows(
        read_documents(spark, path, doc_ids=(100, 900)), expected_subset
    )


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert (
        read_documents(spark, str(tmp_path)).count()
        == read_range(spark, str(tmp_path), 0, 9).count()
        == 0
    )


def test_lexicon_shares_suffixes_and_rejects_unknown_words(tmp_path):
    stems = {b"walk": [1], b"talk": [2], b"balk": [3, 4]}
    suffixes = {b"": [], b"s": [7], b"ing": [8, 9]}
    entries = {
        stem + suffix: stem_ids + suffix_ids
        for stem, stem_ids in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    is_known, ids = lexicon.lookup(
        pa.array([b"", b"wal", *entries, b"walkings", b"\xff"])
    )
    assert is_known.tolist() == [
        False,
        False,
        *[True] * 9,
        False,
        False,
    ] and ids.to_pylist() == list(entries.values())
    # Expect the start state, one state after each of ? (the first letter), a, l, k, i and n, and one on each side of the end of a word.
    assert lexicon.states == 9


@pytest.mark.parametrize("lexicon_words", [0, 300, 10**5])
def test_codec_matches_reference_tokenizer_for_any_lexicon_size(spark, lexicon_words):
    rows = make_edge_case_rows() + list(enumerate(make_edge_case_texts()))
    docs_df = documents(spark, rows)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    codec = BpeCodec.for_corpus(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), lexicon_words
    )
    expected = [
        (
            doc_id,
            len(ids),
            ids,
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            tokenizer.decode(ids, False),
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
        )
    ]
    assert has_same_rows(codec.encode(docs_df, with_decoded=True), expected)


def test_decodes_stored_token_ids(spark):
    docs_df = documents(spark, [(1, "Grüße,\n WORLD 🎬<|endoftext|>"), (2, None)])
    codec = BpeCodec.for_corpus(
        docs_df.limit(0), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    decoded_df = codec.decode(codec.encode(docs_df), readable=True).select(
        "doc_id", "decoded"
    )
    assert has_same_rows(decoded_df, [(1, "grüße , world 🎬 <|endoftext|>"), (2, "")])
    invalid_ids_df = create_local_df(
        spark, [([0, None, -1, 10**6, 1],), (None,)], "ids array<int>"
    )
    assert has_same_rows(
        codec.decode(invalid_ids_df).select("decoded"), [('! "',), ("",)]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="expected a tokenizer"):
        WordSplitter(
            json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
        )
