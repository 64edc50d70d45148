"""Tests comparing SimHash fingerprints, edges and connected components with a brute-force all-pairs reference."""

import re
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from foilwake.llm import queries
from foilwake.llm.batches import PARQUET_BATCH_SIZE_KEY
from foilwake.llm.components import connected_components
from foilwake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from foilwake.session import write_out
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    read_rows,
    make_corpus_df,
    write_corpus,
)


def simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_fingerprints_and_components_match_brute_force(spark, any_corpus):
    rows = [
        (doc_id, simhash(text)) for doc_id, text in read_rows(any_corpus, "documents")
    ]
    fingerprints = {value for _, value in rows}
    roots = find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    min_id_by_root = {
        roots[value]: doc_id
        for doc_id, value in reversed(sort_rows(rows))
        if doc_id is not None
    }
    expected = sort_rows(
        (doc_id, f"{value:016x}", min_id_by_root.get(roots[value]))
        for doc_id, value in rows
    )
    assert (
        collect_sorted_tuples(
            queries.near_copy_groups(spark, any_corpus),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "bits, crowd", [(1, 1_000), (2, 1_000), (2, 2), (2, 0), (3, 3), (4, 1_000)]
)
def test_edges_connect_exactly_the_fingerprints_within_max_distance(spark, bits, crowd):
    rng, values = Random(bits), [0, -1, -(2**63)]
    for _ in range(12):
        values.append(rng.getrandbits(64) - 2**63)
        for _ in range(12):
            flip_mask = sum(
                1 << bit
                for bit in rng.sample(
                    [0, 1, 2, 20, 21, 31, 32, 42, 62, 63], rng.randint(1, 5)
                )
            )
            values.append((((values[-1] + 2**63) ^ flip_mask) % 2**64) - 2**63)
    fingerprints = set(values)

    fingerprints_df = make_df(
        spark, "fingerprint bigint", ({"fingerprint": value} for value in fingerprints)
    )
    edges = collect_sorted_tuples(link_fingerprints(fingerprints_df, bits, crowd))
    assert edges and all(0 < hamming_distance(*edge) <= bits for edge in edges)
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, bits)
    )


def test_dense_cluster_is_connected_without_emitting_all_pairs(spark):
    cluster = [
        (1 << first) | (1 << second) for first, second in combinations(range(32), 2)
    ]
    edges = collect_sorted_tuples(
        link_fingerprints(
            make_df(
                spark,
                "fingerprint bigint",
                ({"fingerprint": value} for value in cluster),
            )
        )
    )
    assert set(find_component_roots(cluster, edges).values()) == {3} and len(
        edges
    ) < len(find_near_duplicate_pairs(cluster, 2))


def test_grouping_many_texts_avoids_large_broadcast(spark, settings, tmp_path):
    rng = Random(11)
    texts = [generate_text(rng, 12) for _ in range(10_000)]
    corpus_dir = write_corpus(tmp_path, documents=enumerate([*texts, texts[5].upper()]))

    settings({"spark.sql.maxBroadcastTableSize": "8m"})
    actual = collect_sorted_tuples(
        queries.near_copy_groups(spark, corpus_dir), "doc_id", "component_id"
    )
    assert actual == [*((doc_id, doc_id) for doc_id in range(10_000)), (10_000, 5)]


def test_grouping_many_duplicates_avoids_large_broadcast(spark, settings):
    documents_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "concat('text ', id % 100000) AS text"
    )

    settings({"spark.sql.maxBroadcastTableSize": "8m"})
    result_df = find_near_duplicates(documents_df).selectExpr(
        "doc_id - component_id AS gap", "kept"
    )
    assert collect_sorted_tuples(result_df.groupBy("gap", "kept").count()) == [
        (0, True, 100_000),
        (100_000, False, 100_000),
    ]


@pytest.mark.parametrize("own, expected", [(None, "256"), ("1000", "1000")])
def test_small_parquet_batch_size_applies_only_to_text_scan(
    spark, settings, monkeypatch, own, expected
):
    batch_sizes = []

    def capture_batch_size(df):
        batch_sizes.append(spark.conf.get(PARQUET_BATCH_SIZE_KEY, None))
        return write_out(df)

    settings({PARQUET_BATCH_SIZE_KEY: own} if own else {})
    monkeypatch.setattr("foilwake.llm.simhash.write_out", capture_batch_size)
    find_near_duplicates(make_corpus_df(spark, "documents", [(1, "some text")]))
    assert batch_sizes == [expected, own, own]


def test_connected_components_on_many_chains_avoids_large_broadcast(spark, settings):
    edges_df = (
        spark.range(600_000)
        .filter("id % 3 > 0")
        .selectExpr("id AS left", "id - 1 AS right")
    )

    settings({"spark.sql.maxBroadcastTableSize": "8m"})
    result_df = connected_components(edges_df).selectExpr(
        "node % 3 AS place", "node - root AS gap"
    )
    assert collect_sorted_tuples(result_df.groupBy("place", "gap").count()) == [
        (1, 1, 200_000),
        (2, 2, 200_000),
    ]


def test_linking_does_not_shuffle_or_sort_variant_rows(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return write_out(df)

    monkeypatch.setattr("foilwake.llm.simhash.write_out", capture_plan)
    link_fingerprints(spark.range(100).toDF("fingerprint"))
    exchanges_and_sorts = re.findall(r"(?:Exchange|Sort) .*", "".join(plans))
    assert exchanges_and_sorts and not any(
        "variant" in node or "wildcard" in node for node in exchanges_and_sorts
    )


@pytest.mark.parametrize("bits, crowd", [(1, 1_000), (2, 1_000), (2, 0), (4, 1_000)])
def test_wildcards_cover_every_bit_position(spark, bits, crowd):
    rng = Random(bits)
    num_segments = bits // 2 + 1
    pairs = set()
    for offset in range(64):
        segment_bounds = pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
        one_bit_per_segment = sum(
            1 << (start + offset % (end - start)) for start, end in segment_bounds
        )
        value = rng.getrandbits(64)
        pairs.add(frozenset((value - 2**63, (value ^ one_bit_per_segment) - 2**63)))

    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        ({"fingerprint": value} for pair in pairs for value in pair),
    )
    assert (
        set(
            map(
                frozenset,
                collect_sorted_tuples(link_fingerprints(fingerprints_df, bits, crowd)),
            )
        )
        == pairs
    )


def test_linking_broadcasts_only_size_checked_hot_key_table(spark):
    materialized_df = write_out(spark.range(100).toDF("fingerprint"))
    plan = get_physical_plan(link_fingerprints(materialized_df))
    assert set(
        re.findall(r"BroadcastExchange.*?(FileScan|Scan ExistingRDD)", plan, re.DOTALL)
    ) == {"Scan ExistingRDD"}


def test_component_root_is_smallest_node_for_chains_stars_and_degenerate_edges(spark):
    chain = Random(3).sample(range(-50, 50), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 260)),
        (7_000, 7_001),
        (7_001, 7_000),
    ]
    degenerate_edges = [(9, 9), (8_000, 8_000), (None, 5), (None, None)]
    edges_df = make_df(
        spark,
        "left bigint, right bigint",
        ({"left": left, "right": right} for left, right in edges + degenerate_edges),
    )
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_drop_near_duplicates_keeps_lowest_id_per_group_and_preserves_schema(spark):
    rng = Random(5)
    original = generate_text(rng, 4_000)
    unrelated = generate_text(rng, 4_000)
    candidates = (f"{original} {generate_text(rng, 10)}" for _ in range(20))
    near_duplicate = next(
        text
        for text in candidates
        if 0 < hamming_distance(simhash(original), simhash(text)) <= 2
    )

    rows = [
        (5, original),
        (3, near_duplicate),
        (None, original),
        (5, unrelated),
        (8, None),
        (9, " "),
    ]
    documents_df = make_corpus_df(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (3, near_duplicate),
        (5, unrelated),
        (8, None),
    ]
