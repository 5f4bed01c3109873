"""Queries served from a store match freshly computed results and tolerate missing store entries."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest
from filmlake.models.library import ModelLibrary
from filmlake.sources.tables import FILM_TABLE, read_table, table_path


def test_default_store_is_reused_until_catalogue_changes(spark, library, tmp_path):
    def append_and_get_store_root(num_rows):
        if num_rows:
            library.catalogue.records.limit(num_rows).write.mode("append").parquet(
                table_path(str(tmp_path), FILM_TABLE)
            )
        return ModelLibrary.stored(spark, str(tmp_path)).store.root

    assert (
        append_and_get_store_root(5)
        == append_and_get_store_root(0)
        != append_and_get_store_root(1)
    )
