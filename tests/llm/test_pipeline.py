"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from hashlib import sha256
from random import Random

import corpus_pipeline
from foilwake.session import write_out
from tests.builders import collect_sorted_tuples
from tests.llm.corpora import generate_text, read_rows, write_corpus


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(5)
    long_text = generate_text(rng, 4_000)
    benchmark_text = generate_text(rng, 30)
    clean_texts = dict(
        enumerate([long_text, *(generate_text(rng, 40) for _ in range(29))])
    )
    toxic_texts = {
        doc_id: f"{generate_text(rng, 20)} idiot {generate_text(rng, 20)}"
        for doc_id in range(100, 120)
    }
    drops_by_stage = {
        "toxicity": toxic_texts | {120: f"{generate_text(rng, 20)} 1d10t"},
        "exact_dedup": {-1: clean_texts[1].upper()},
        "simhash_near_dedup": {200: f"{long_text} and a few more words"},
        "decontamination": {
            300: f"{generate_text(rng, 20)} {benchmark_text.replace(benchmark_text.split()[9], 'changed')}"
        },
        "byte_bpe": {},
    }
    documents = [
        row
        for texts in (clean_texts, *drops_by_stage.values())
        for row in texts.items()
    ]
    labels = [
        (doc_id, None, int(doc_id in toxic_texts))
        for doc_id in clean_texts | toxic_texts
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, benchmark_text)]
    )

    df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == list(drops_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        ids_before = set(collect_sorted_tuples(df, "doc_id"))
        df = write_out(stage(spark, df, corpus_dir))
        assert collect_sorted_tuples(df, "doc_id") == sorted(
            ids_before - {(doc_id,) for doc_id in drops_by_stage[name]}
        )
    assert dict(collect_sorted_tuples(df, "doc_id", "decoded_sha256")) == {
        doc_id: sha256(text.encode()).hexdigest()
        for doc_id, text in clean_texts.items()
    }


def test_near_deduplication_of_many_texts_avoids_large_broadcast(
    spark, settings, tmp_path
):
    rng = Random(7)
    texts = [generate_text(rng, 12) for _ in range(50_000)]
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate([*texts, f" {texts[0]} "]))
    )

    # Broadcasting even the single key to drop allocates a full memory page of up to 64 MB.
    settings({"spark.sql.maxBroadcastTableSize": "80m"})
    deduplicated_df = corpus_pipeline.remove_near_copies(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == list(
        enumerate(texts)
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    text_by_digest = {
        sha256((text or "").encode()).hexdigest(): text or ""
        for _, text in read_rows(odd_corpus, "documents")
    }
    output_rows = collect_sorted_tuples(
        corpus_pipeline.run(spark, odd_corpus), "doc_id", "decoded_sha256"
    )
    output_documents = [
        (doc_id, text_by_digest[digest]) for doc_id, digest in output_rows
    ]

    assert len({text for _, text in output_documents}) == len(output_documents)
    assert {
        (100, "repeated row"),
        (101, "one id"),
        (101, "two texts"),
        (None, "no id"),
        (5, "ONE"),
    } < set(output_documents)
    assert not any(
        "clown" in text or "MIT License" in text for _, text in output_documents
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, empty_corpus), "doc_id", "token_ids"
        )
        == []
    )
