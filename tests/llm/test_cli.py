"""End-to-end tests that chain the corpus CLI commands. All pages, labels and benchmark items are synthetic."""

import random

import pytest

from filmlake.llm.cli import main
from filmlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from filmlake.llm.token_store import read_documents
from filmlake.llm.tokenizing import resolve_tokenizer_path
from filmlake.operators.bounded import create_local_df
from filmlake.session import map_concurrently
from tests.llm.corpora import prose, has_same_rows
from tests.llm.test_tokens import reference_token_ids

FIRST, SECOND, THIRD = (prose(random.Random(seed), 40) for seed in range(3))
TEXTS = [
    FIRST,
    FIRST,
    f"{SECOND} one two three four",
    f"{THIRD}|one two three four",
    "too short",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Run every command and return the base directory, with each output in a subdirectory named after its command."""
    base_dir = tmp_path_factory.mktemp("commands")
    pages = [
        (i, "http://a.test", f"<nav>Home</nav><article>{text}</article>")
        for i, text in enumerate(TEXTS)
    ]
    create_local_df(
        spark, pages, "page_id bigint, url string, html string"
    ).write.parquet(f"{base_dir}/pages")
    create_local_df(spark, [(0, 1)], "doc_id bigint, quality int").write.parquet(
        f"{base_dir}/labels"
    )
    create_local_df(
        spark, [(0, "two three four five")], "item_id bigint, text string"
    ).write.parquet(f"{base_dir}/items")

    def run_command(command, *options, source="extract"):
        main([command, f"{base_dir}/{source}", f"{base_dir}/{command}", *options])

    run_command("extract", source="pages")
    commands = [
        ("filter-quality", "--labels", f"{base_dir}/labels", "--stratum", "url"),
        ("drop-near-duplicates",),
        ("strip-repeats", "--min-bytes", "18"),
        ("find-repeated-words", "--min-words", "3"),
        ("decontaminate", "--benchmark", f"{base_dir}/items", "--window-words", "3"),
        ("train-lm",),
        ("shard", "--shards", "2"),
        ("encode", "--tokenizer", resolve_tokenizer_path(WORD_TOKENIZER)),
        (
            "write-tokens",
            "--tokenizer",
            resolve_tokenizer_path(BYTE_TOKENIZER),
            "--end-id",
            "7",
        ),
    ]
    map_concurrently(spark, lambda command: run_command(*command), commands)
    run_command("score", "--model", f"{base_dir}/train-lm")
    return base_dir


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("extract", "text", TEXTS),
        ("filter-quality", "doc_id", [0, 1, 2, 3]),
        ("drop-near-duplicates", "doc_id", [0, 2, 3, 4]),
        ("strip-repeats", "text", [FIRST, TEXTS[2], f"{THIRD}|", TEXTS[4]]),
        (
            "find-repeated-words",
            "kept",
            [FIRST, "", TEXTS[2], f"{THIRD}|one", TEXTS[4]],
        ),
        ("decontaminate", "doc_id", [0, 1, 4]),
        ("score", "n_known", [41, 41, 45, 44, 3]),
        ("shard", "shard", [0, 0, 0, 1, 1]),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_command_writes_expected_output(spark, folder, command, column, expected):
    assert has_same_rows(
        spark.read.parquet(f"{folder}/{command}").select(column), zip(expected)
    )


def test_both_encoders_match_reference_token_ids(spark, folder):
    assert has_same_rows(
        spark.read.parquet(f"{folder}/encode").select("ids"),
        zip(reference_token_ids(WORD_TOKENIZER, TEXTS)),
    )
    ids_with_eos = [[*ids, 7] for ids in reference_token_ids(BYTE_TOKENIZER, TEXTS)]
    assert has_same_rows(
        read_documents(spark, f"{folder}/write-tokens").select("ids"), zip(ids_with_eos)
    )


def test_rejects_existing_output_path(folder):
    with pytest.raises(SystemExit, match="exists"):
        main(["shard", f"{folder}/extract", f"{folder}/pages"])
