"""Tests that force the salted shuffle joins used for large corpora, since small corpora are always broadcast."""

import re
from functools import partial

import pytest

from foilwake.llm import queries
from foilwake.llm.components import connected_components
from foilwake.llm.corpus import Corpus
from foilwake.llm.exact_dedup import drop_exact_duplicates
from foilwake.llm.simhash import drop_near_duplicates
from foilwake.operators.lookup import Lookup
from foilwake.session import write_out
from tests.builders import make_df, collect_sorted_tuples
from tests.compare import get_physical_plan

MODULES_USING_LOOKUP = (
    "components",
    "decontamination",
    "documents",
    "exact_dedup",
    "simhash",
    "url_filter",
    "warc",
)


def disable_broadcasts(monkeypatch):
    for module in MODULES_USING_LOOKUP:
        monkeypatch.setattr(
            f"foilwake.llm.{module}.Lookup",
            partial(Lookup, broadcast_bytes=-1, rows_per_task=1),
        )


def without_copies(spark, folder):
    return drop_exact_duplicates(Corpus(spark, folder).documents()).select(
        "doc_id", "text"
    )


def without_near_copies(spark, folder):
    return drop_near_duplicates(Corpus(spark, folder).documents()).select(
        "doc_id", "text"
    )


@pytest.mark.parametrize(
    "query",
    [
        without_copies,
        without_near_copies,
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.warc_round_trip,
    ],
)
def test_results_are_unchanged_with_broadcasts_disabled(
    spark, monkeypatch, odd_corpus, query
):
    expected = collect_sorted_tuples(query(spark, odd_corpus))
    disable_broadcasts(monkeypatch)
    assert collect_sorted_tuples(query(spark, odd_corpus)) == expected


def test_shuffle_joins_on_high_degree_node_are_salted(spark, monkeypatch, settings):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return write_out(df)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    disable_broadcasts(monkeypatch)
    monkeypatch.setattr("foilwake.llm.components.write_out", capture_plan)
    edges_df = make_df(
        spark,
        "left bigint, right bigint",
        ({"left": 50, "right": leaf} for leaf in range(100)),
    )

    assert collect_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 100)
    ]
    joins = re.findall(r"SortMergeJoin.*", "".join(plans))
    assert joins and all("_salt" in join for join in joins)
