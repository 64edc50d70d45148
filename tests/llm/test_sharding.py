"""Tests for the Feistel permutation and the shard assignment derived from it."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from foilwake.llm import queries
from foilwake.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.builders import collect_sorted_tuples
from tests.compare import get_physical_plan
from tests.llm.corpora import make_documents_df, sort_rows, read_rows


def assign_round_robin(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 65, 1_025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("position", permutation.apply(col("id")))
    actual = collect_sorted_tuples(
        permuted_df.withColumn("back", permutation.invert(col("position")))
    )
    assert (
        sorted(position for _, position, _ in actual)
        == [restored_id for _, _, restored_id in actual]
        == list(range(size))
    )


def test_permutation_is_computed_per_row_on_large_domain(spark):
    permutation = FeistelPermutation(10**13 + 1)
    position = permutation.apply(col("id"))
    actual = collect_sorted_tuples(
        spark.range(10**13 - 50, 10**13).select(
            "id", position.alias("to"), permutation.invert(position)
        )
    )
    assert all(
        0 <= position <= 10**13 and restored_id == row_id
        for row_id, position, restored_id in actual
    )


def test_assigns_each_document_one_slot_in_balanced_shards(spark, any_corpus):
    sharded_df = queries.shuffled_shards(spark, any_corpus)
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(any_corpus, "documents")
    ]
    expected = sort_rows(
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in contents
    )

    assert (
        collect_sorted_tuples(
            sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == assign_round_robin(
        len(contents), queries.NUM_SHARDS
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))


def test_shuffle_depends_on_seed_but_not_on_partitioning(spark, settings):
    def collect_assignments(num_partitions, seed):
        df = spark.range(2_000).repartition(num_partitions)
        return collect_sorted_tuples(
            assign_shards(df, ["id"], 8, seed), "id", "row_number", "shard", "slot"
        )

    baseline = collect_assignments(1, seed=1)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_assignments(7, seed=1) == baseline != collect_assignments(7, seed=2)

    ids, row_numbers, shards, slots = np.transpose(baseline)
    assert (ids == row_numbers).all() and abs(np.corrcoef(ids, slots)[0, 1]) < 0.1
    assert min(Counter(zip(shards, shards[1:])).values()) > 10


def test_rows_with_tied_sort_keys_get_unique_slots_and_keep_columns(spark):
    documents_df = make_documents_df(spark, ["same"] * 40)
    sharded_df = assign_shards(documents_df, ["text"], 3)
    assert sharded_df.columns == [*documents_df.columns, "row_number"]
    assert collect_sorted_tuples(sharded_df, "shard", "slot") == assign_round_robin(
        40, 3
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "number", "row") == [
        (doc_id, "number", "row") for doc_id in range(40)
    ]


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(101), ["id"], 2),
        str(tmp_path / "shards"),
        rows_per_file=20,
    )
    slots = sorted(
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=0/*.parquet")
    )
    assert slots == [list(range(20)), list(range(20, 40)), list(range(40, 51))]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(spark.range(1), ["id"], 0)
