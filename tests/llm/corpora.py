"""Small corpora for operator tests. All text, including the low-quality samples, is synthetic."""

import random
import re

import pyarrow.parquet as pq

from filmlake.operators.bounded import create_local_df
from filmlake.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_hash start stop spans kept home block shard slot row_number part serial document words window position "
    "fingerprint count level stratum n_words row ids held_out host wrapper docs facts"
).split()

_SYLLABLES = "ka lo mi ne su ta ré ßo жи 山 Xu Ba".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(rng, n_words):
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(seed=0, n_documents=120):
    """Generate ``(doc_id, text)`` rows with duplicate texts, rows and IDs, shared passages, nulls, blanks and long texts.

    A third of the rows share the same passage.
    """
    rng = random.Random(seed)
    common_passage = prose(rng, 40)
    passages = [prose(rng, rng.randint(5, 60)) for _ in range(12)]
    texts = []
    for i in range(n_documents):
        parts = [
            prose(rng, rng.randint(0, 50)),
            rng.choice(passages)[rng.randrange(9) :],
            prose(rng, rng.randint(0, 9)),
        ]
        texts.append(
            rng.choice([" ", "\n", " \t\r\n"]).join(
                parts + [common_passage] * (i % 3 == 0)
            )
        )
    long_text = prose(rng, 22_000)
    texts += [
        None,
        "",
        " \n\t ",
        "one",
        "one",
        "Two words",
        "no\xa0break here \x00 🎬",
        texts[1],
        texts[1].upper(),
    ]
    texts += [
        long_text,
        f"{long_text[3000:90_000]} changed {long_text[90_000:]}",
        "a" * 300,
        "a" * 70,
        "ab " * 400,
        "ab " * 30,
    ]
    ids = rng.sample(range(-50, 10_000), len(texts) - 1) + [2**62]
    rows = list(zip(ids, texts))
    return rows + [
        rows[0],
        rows[0],
        (ids[2], texts[5] + " other"),
        (None, texts[3]),
        (None, None),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame with an extra column for each conflicting name not already in ``schema``."""
    df = create_local_df(spark, rows, schema)
    extra_columns = [
        f"'extra' as `{name}`"
        for name in [*CONFLICTING_COLUMNS, "with.dot"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).repartition(3)


def read_table_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return [
        tuple(row.values())
        for row in pq.read_table(
            table_path(data_dir, name), columns=list(columns)
        ).to_pylist()
    ]


def has_same_rows(actual, expected):
    """Assert that the rows are equal as multisets and return True. If ``actual`` is a DataFrame, collect it first."""
    actual = map(tuple, actual.collect()) if hasattr(actual, "collect") else actual
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    return True
