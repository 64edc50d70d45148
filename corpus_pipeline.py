"""Training data pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory containing the
labels and benchmark items. Every stage except the last filters rows and preserves all input columns, regardless
of their names. Null texts are treated as empty strings and are therefore duplicates of each other. Identical rows
are deduplicated, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwake.llm.corpus import Corpus
from foilwake.llm.decontamination import drop_contaminated
from foilwake.llm.exact_dedup import drop_exact_duplicates
from foilwake.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    tokenize,
)
from foilwake.llm.simhash import drop_near_duplicates
from foilwake.llm.toxicity import ToxicityModel, drop_toxic
from foilwake.session import write_out


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their training labels, then drop the documents it flags."""
    return drop_toxic(
        docs,
        ToxicityModel.train(docs, Corpus(spark, sf_dir).training_labels()),
        TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ at most in the case of A-Z, keep the one with the greatest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and token count, with digests of the IDs and the decoded bytes."""
    return tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir))
    return docs
