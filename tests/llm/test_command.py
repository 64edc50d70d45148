"""Tests for the corpus query CLI."""

from foilwake.llm.__main__ import main
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import write_corpus


def test_writes_named_query_result_to_parquet(spark, tmp_path):
    corpus = write_corpus(tmp_path, documents=[(1, "Released under the MIT License.")])
    main(["license_findings", "--corpus", corpus, "--out", str(tmp_path / "findings")])
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "findings")), "doc_id", "labels"
    ) == [(1, "mit")]
