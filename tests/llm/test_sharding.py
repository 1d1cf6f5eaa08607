import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termloom.llm import queries, sharding
from tests.llm import samples
from tests.support import assert_same_rows, physical_plan, table_to_rows


def assert_contiguous_positions(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == sorted(
        (shard, n) for shard in sizes for n in range(sizes[shard])
    )


def test_document_shards_assigns_every_row_by_key(spark, folder):
    result = queries.document_shards(spark, folder)
    assert "Python" not in physical_plan(result)
    rows = table_to_rows(result)
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in samples.read_texts(folder)
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_contiguous_positions([row[4:6] for row in rows])
    assert len({(row[0], row[4]) for row in rows}) == len({row[0] for row in rows})
    assert all(
        0 <= shard < 16 and new_shard in (shard, 16) for *_, shard, _, new_shard in rows
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    shard = sharding.shard_for_key(F.col("id"), [1, 0, 3, 4])
    fractions = {
        n: size / 40_000
        for n, size in table_to_rows(spark.range(40_000).groupBy(shard).count())
    }
    assert fractions == pytest.approx({0: 1 / 8, 2: 3 / 8, 3: 4 / 8}, abs=0.01)


def test_rebalance_minimizes_data_movement(spark):
    df = spark.range(34_000)
    moves = table_to_rows(sharding.plan_rebalance(df, 16, 17, "id"))
    assert {new for *_, new in moves} == {16} and len(moves) == pytest.approx(
        2000, rel=0.1
    )
    assert {
        old
        for _, old, _ in table_to_rows(sharding.plan_rebalance(df, 3, [1, 0, 1], "id"))
    } == {1}


def test_assign_shards_handles_hot_key_and_conflicting_columns(spark, many_partitions):
    keys = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id", "'x' AS Shard"
    )
    sharded = sharding.assign_shards(
        samples.with_conflicting_columns(keys), 3
    ).toArrow()
    samples.assert_conflicting_columns_preserved(sharded)
    assert len(sharded) == 3000 and "Shard" not in sharded.column_names
    assert_contiguous_positions(table_to_rows(sharded.select(["shard", "slot"])))


def test_write_shards_assigns_rows_independently_of_key_type(spark, tmp_path):
    sharding.write_shards(spark.range(200), tmp_path / "out", 4, "id")
    written = spark.read.parquet(str(tmp_path / "out"))
    expected = sharding.shard_for_key(F.col("id").cast("int"), 4)
    assert written.where(F.col("shard") == expected).count() == 200


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_invalid_weights_raise_value_error(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key(F.lit(1), shards)
