from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termloom.plans.components import connected_components
from termloom.plans.joins import (
    BROADCAST_SETTING,
    join,
    measure,
    prefilter_with_pushdown,
    prefilter,
    repeated_join,
)
from termloom.plans.ordering import number_rows, sorted_with_row_numbers, top_k
from termloom.plans.scratch import (
    CHECKPOINT_SETTING,
    cleans_up_scratch,
    scratch_path,
    scratch_scope,
    stage,
)
from termloom.session import temporary_settings
from tests.support import assert_same_rows, physical_plan, table_to_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 2000)
    return stage(
        spark.range(12_000).select("id", key.alias("key"), (row_id % 7).alias("value"))
    )


def test_join_broadcasts_only_within_threshold(spark, skewed):
    right = measure(
        spark.range(10).select(F.col("id").alias("key"), F.lit("x" * 1000).alias("pad"))
    )
    assert right.n_rows == 10 and 10_000 < right.n_bytes < 11_000
    assert "BroadcastHashJoin" in physical_plan(join(skewed, right, "key"))
    with temporary_settings(spark, {BROADCAST_SETTING: 10_000}):
        assert not right.small


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_when_both_sides_are_skewed(skewed, how):
    left = skewed.where("id < 300")
    right = measure(
        skewed.where("id BETWEEN 200 AND 500").select("key", F.col("id").alias("other"))
    )
    expected = left.join(right.rows, "key", how)
    assert_same_rows(
        table_to_rows(join(left, right, "key", how)), table_to_rows(expected)
    )


@pytest.mark.usefixtures("nothing_fits")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    right = measure(spark.range(2000).select(F.col("id").alias("key")))
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        partition_sizes = (
            join(skewed, right, "key").groupBy(F.spark_partition_id()).count()
        )
        assert (
            max(count for _, count in table_to_rows(partition_sizes))
            < skewed.count() / 8
        )


def test_prefilter_matches_keys_of_different_integer_type(spark, skewed):
    filter_keys = measure(spark.createDataFrame([(2,), (2,), (4,)], "key int"))
    filtered = prefilter(skewed, filter_keys, "key")
    assert_same_rows(
        table_to_rows(filtered), table_to_rows(skewed.where("key IN (2, 4)"))
    )


def test_small_key_set_is_pushed_down_to_scan(spark, skewed):
    filter_keys = measure(spark.createDataFrame([(2,), (4,)], "key long"))
    assert "PushedFilters: [In(key, [2,4])]" in physical_plan(
        prefilter_with_pushdown(skewed, filter_keys, "key")
    )


@pytest.mark.usefixtures("nothing_fits")
def test_repeated_join_does_not_reshuffle_cached_side(spark, skewed):
    right = measure(spark.range(2000).select(F.col("id").alias("key")))
    with repeated_join(skewed, right, "key") as join_with:
        join_with(right).collect()
        second_join = join_with(right)
        assert len(second_join.collect()) == skewed.dropna().count()
        assert (
            "Exchange"
            not in physical_plan(second_join).partition("InMemoryTableScan")[0]
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_window_row_number(skewed, within):
    df = skewed.dropna()
    order_by = [F.desc("value"), F.col("id")]
    window = Window.partitionBy(*within)
    rank = F.row_number().over(window.orderBy(order_by))
    size = F.count("*").over(window)
    expected = df.select("id", rank, size)
    numbered = number_rows(df, order_by, within, size_name="size")
    assert_same_rows(
        table_to_rows(numbered.select("id", "rank", "size")), table_to_rows(expected)
    )


def test_top_k_limits_before_the_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k(skewed, 3, ["id"], ["key"])
    )
    assert "TakeOrderedAndProject" in physical_plan(top_k(skewed, 3, ["id"]))


@pytest.mark.parametrize("k", [0, 2, 1500])
def test_top_k_handles_zero_small_and_large_k(skewed, k):
    top_rows = top_k(skewed.where("key = 0"), k, ["id"], ["key"]).select("id", "rank")
    ids = sorted(row[0] for row in table_to_rows(skewed) if row[1] == 0)
    assert sorted(table_to_rows(top_rows)) == list(zip(ids, range(1, k + 1)))


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(node, 1000) for node in range(1001, 1200)]
    edges = spark.createDataFrame(
        chain + star + star + [(5000, 5000)], "source long, target long"
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in table_to_rows(components)) == [
        (0, 401),
        (1000, 200),
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING, "") in scratch_path(spark)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer = stage(spark.range(3))
    with scratch_scope(spark):
        inner = stage(spark.range(3))
        assert exists(inner)
    assert exists(outer) and not exists(inner)


def test_scratch_cleanup_keeps_only_tables_referenced_by_result(spark):
    @cleans_up_scratch
    def operator():
        df = stage(stage(spark.range(3)))
        size_df = stage(stage(spark.range(5)))
        return df.withColumn("size", size_df.agg(F.count("*")).scalar())

    with scratch_scope(spark):
        existing_df = stage(spark.range(1))
        result = operator()
        assert len(list(Path(urlparse(scratch_path(spark)).path).parent.iterdir())) == 3
        assert (
            sorted(table_to_rows(result)) == [(0, 5), (1, 5), (2, 5)]
            and existing_df.count() == 1
        )


@pytest.mark.usefixtures("many_partitions")
def test_sorted_with_row_numbers_preserves_order_without_extra_shuffle(spark):
    with sorted_with_row_numbers(
        spark.range(1000), [F.desc("id")], "position"
    ) as numbered:
        assert table_to_rows(numbered) == [
            (1000 - position, position) for position in range(1, 1001)
        ]
        assert (
            "Exchange" not in physical_plan(numbered).partition("InMemoryRelation")[0]
        )
