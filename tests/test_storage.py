"""Tests for keyed upserts, the shared workspace, and joins above the broadcast threshold."""

import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.joins import skew_aware_join
from curbline.storage import workspace
from curbline.storage.files import write_table
from curbline.warehouse.upserts import UpsertTable
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

SCHEMA = StructType().add("key", "integer").add("value", "integer")
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_key_value_df(spark, values):
    return create_df(
        spark, ({"key": key, "value": value} for key, value in values.items()), SCHEMA
    )


def test_upserts_match_dict_updates_across_merges(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], merge_factor=3)
    rng, snapshots = random.Random(3), [{}]
    for version in range(11):
        changes = {key: rng.choice([version, None]) for key in rng.sample(range(12), 4)}
        table.upsert(create_key_value_df(spark, changes), version)
        snapshots.append(snapshots[-1] | changes)

    for version in (0, 2, 3, 8, 9, 11):
        assert_rows(table.read(before=version), list(snapshots[version].items()))
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 3

    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert len(list(tmp_path.iterdir())) == 3
    assert_rows(table.read(), list(snapshots[11].items()))
    assert_rows(table.read(before=10), list(snapshots[10].items()))


def test_with_previous_looks_up_rows_without_shuffling_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version, changes in enumerate([{1: 0, 2: 0, 3: 0}, {2: 1}, {2: 2}]):
        table.upsert(create_key_value_df(spark, changes), version)
    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        result_df = table.with_previous(
            create_key_value_df(spark, {1: 9, 2: 9, 4: 9}), before=2
        )
        assert_rows(
            result_df.select("key", "previous.value"), [(1, 0), (2, 1), (4, None)]
        )
        semi_joins = [
            line
            for line in get_physical_plan(result_df).splitlines()
            if "LeftSemi" in line
        ]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_uncommitted_write_is_ignored_and_overwritten_by_next_write(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_key_value_df(spark, {1: 1}), 0)
    table.upsert(create_key_value_df(spark, {1: 2, 2: 2}), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_rows(table.read()) == [(1, 1)]

    table.upsert(create_key_value_df(spark, {3: 3}), table.next_version())
    assert_rows(table.read(), [(1, 1), (3, 3)])
    table.replace(create_key_value_df(spark, {4: 4}), table.next_version())
    assert collect_rows(table.read()) == [(4, 4)]
    with pytest.raises(ValueError, match="already past version 0"):
        table.upsert(create_key_value_df(spark, {5: 5}), 0)


def test_write_table_only_overwrites_tables(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for non_table_path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(non_table_path))
    assert notes_path.read_text() == "keep"

    write_table(spark.range(5), str(tmp_path / "table"))
    assert write_table(spark.range(2), str(tmp_path / "table")).count() == 2


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (workspace.new_work_folder(spark, "test") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_salts_hot_key_when_dimension_is_too_large_to_broadcast(spark, how):
    id_col = F.col("id")
    join_key = F.when(id_col % 2 == 0, 7).when(id_col % 11 > 0, id_col % 60)
    fact_df = spark.range(4000, numPartitions=16).select(
        join_key.alias("key"), F.lit("same").alias("row")
    )
    dim_df = spark.range(50).select(
        id_col.alias("key"), id_col.cast("string").alias("name")
    )

    with settings(spark, NO_BROADCAST_OR_AQE_CONF):
        broadcast_df = skew_aware_join(fact_df, dim_df, ["key"], how)
        salted_df = skew_aware_join(
            fact_df, dim_df, ["key"], how, broadcast_bytes=100, rows_per_salt=100
        )
        assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
        assert "SortMergeJoin" in get_physical_plan(salted_df)
        assert_rows(broadcast_df, fact_df.join(dim_df, "key", how))
        assert_rows(salted_df, broadcast_df)
        partition_counts = collect_rows(
            salted_df.groupBy(F.spark_partition_id()).agg(F.count_if(F.expr("key = 7")))
        )
        assert max(hot_key_count for _, hot_key_count in partition_counts) < 1000
