"""Test driver memory usage during language model scoring."""

import tracemalloc

import pytest

from filmlake.llm.lm_scoring import LanguageModel, ModelConfig
from tests.llm.corpora import documents


def test_normalizer_table_is_not_fully_materialized_on_driver(spark):
    docs_df = documents(spark, [(1, " ".join(f"w{i}" for i in range(8200)))])
    model = LanguageModel.fit(docs_df, ModelConfig(rounds=0))
    tracemalloc.start()
    try:
        scored_row = model.score(docs_df).first()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scored_row.score == pytest.approx(scored_row.base_score, rel=1e-6)
    assert peak_bytes < 8192 * 2048 * 4
