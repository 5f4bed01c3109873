"""Tests for physical plan structure and the storage location of intermediate results."""

import re
from types import SimpleNamespace

import pytest

from filmlake.plans import catalogue, intake
from filmlake.storage import CHECKPOINT_SETTING, scratch_path, get_shared_dir
from tests.support import plan_of


@pytest.fixture
def whole_plans(spark, many_partitions):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cast_counts_reads_only_id_and_cast_columns(spark, tiny_dir, whole_plans):
    read_schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*?)>",
            plan_of(catalogue.cast_counts(spark, tiny_dir)),
        )
    )
    assert read_schemas == {
        "row_id:bigint,id:string",
        "row_id:bigint,id:string,cast_list:string",
    }


@pytest.mark.parametrize(
    "query",
    [catalogue.cast_counts, catalogue.film_texts],
    ids=lambda query: query.__name__,
)
def test_salted_join_scans_each_table_once(spark, tiny_dir, whole_plans, query):
    assert plan_of(query(spark, tiny_dir)).count("ReadSchema") == 2


def test_routing_shuffles_once_and_never_sorts(spark, tiny_dir, whole_plans):
    plan = plan_of(intake.route_requests(spark, tiny_dir))
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch_path(spark, "example").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
