"""A step that serves results from the store waits only for the models it uses."""

import random
from filmlake.operators.bounded import create_local_df
from filmlake.operators.substring import AnchorIndex
from tests.support import collect_sorted_tuples


def test_anchor_index_keeps_all_postings_for_anchors_and_first_k_for_shorter_substrings(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abé", k=rng.randrange(9))) for _ in range(60)]
    AnchorIndex.write(
        create_local_df(spark, enumerate(texts), "id bigint, text string"),
        3,
        str(tmp_path),
    )
    substrings = {
        text[start : start + size]
        for text in texts
        for start in range(len(text))
        for size in range(1, 5)
    }
    postings = {
        substring: [text_id for text_id, text in enumerate(texts) if substring in text]
        for substring in sorted(substrings)
    }
    expected = [
        (substring, text_id)
        for substring, text_ids in postings.items()
        for text_id in (text_ids if len(substring) == 4 else text_ids[:3])
    ]
    assert (
        collect_sorted_tuples(AnchorIndex.read(spark, str(tmp_path)).postings)
        == expected
    )
