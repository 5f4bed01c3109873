"""Short similar-film lists are padded without checkpointing a second copy of all matches."""

from filmlake.models import recommender
from filmlake.operators.bounded import create_local_df
from tests.support import collect_sorted_tuples


def test_padding_checkpoints_only_the_added_rows(spark, monkeypatch):
    film_term_pairs = [
        (0, 0),
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 0),
    ]
    rows = [
        (row_id, vector_id, [term_id], [1.0])
        for vector_id, (row_id, term_id) in enumerate(film_term_pairs)
    ]
    vectors_df = create_local_df(
        spark,
        rows,
        "row_id bigint, id bigint, term_ids array<int>, weights array<double>",
    )
    model = recommender.Recommender(
        create_local_df(spark, [(0, 1.0), (1, 1.0)], "term_id int, idf double"),
        vectors_df,
    )
    checkpointed_dfs = []
    original_checkpoint = recommender.checkpoint
    monkeypatch.setattr(
        recommender,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    similar_df = model.similar_films(
        create_local_df(spark, [(0, 4)], "row_id bigint, k int"), 4
    )

    assert collect_sorted_tuples(similar_df, "rank", "similar_row_id") == [
        (1, 2),
        (2, 8),
        (3, 1),
        (4, 3),
    ]
    assert (
        sum(
            df.count()
            for df in checkpointed_dfs
            if df.sparkSession is spark and "match_id" in df.columns
        )
        == 2
    )
