"""Named queries that apply each operator, with its production settings, to a whole corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from foilwake.llm.byte_bpe import ByteBpeTokenizer
from foilwake.llm.corpus import Corpus, held_out
from foilwake.llm.decontamination import flag_contaminated
from foilwake.llm.documents import doc_id, text_or_empty
from foilwake.llm.exact_dedup import find_duplicates
from foilwake.llm.licenses import scan_licenses
from foilwake.llm.quality import QualityModel, extract_features
from foilwake.llm.sharding import assign_shards
from foilwake.llm.simhash import find_near_duplicates
from foilwake.llm.toxicity import ToxicityModel
from foilwake.llm.url_filter import UrlRule, TemplateTree, filter_urls, label_crawl
from foilwake.llm.warc import read_warc, write_warc
from foilwake.session import new_scratch_path, write_out

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
NUM_SHARDS = 16
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item, and locate the closest match."""
    corpus = Corpus(spark, folder)
    return flag_contaminated(corpus.documents(), corpus.benchmark())


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize(Corpus(spark, folder).documents(), tokenizer_folder).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability after normalising obfuscated words."""
    corpus = Corpus(spark, folder)
    model = ToxicityModel.train(corpus.documents(), corpus.training_labels())
    return _build_predictions(
        corpus.documents(), model.score(text_or_empty()), TOXICITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The highest id in each group is kept."""
    dedup_results = find_duplicates(Corpus(spark, folder).documents())
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle, balancing shards by row count."""
    content = text_or_empty().cast("binary")
    size = octet_length(content).cast("bigint") + 1
    doc_stats = (
        Corpus(spark, folder)
        .documents()
        .select(doc_id(), size.alias("size"), crc32(content).alias("text_crc32"))
    )
    return assign_shards(write_out(doc_stats), doc_stats.columns, NUM_SHARDS).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component of near-duplicates."""
    groups = find_near_duplicates(
        Corpus(spark, folder).documents(), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document by phrase or template matching. A phrase match scores 1."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    has_phrase = (F.size("places") > 0).cast("double")
    return scan_licenses(Corpus(spark, folder).documents()).select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        greatest(array_max("matches.containment"), has_phrase).alias("score"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its path template."""
    pages = Corpus(spark, folder).pages()
    return filter_urls(
        pages, TemplateTree.grow(label_crawl(pages, URL_RULES)), URL_RULES
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to dictionary-compressed WARC archives and read each page's record back."""
    warc_path = new_scratch_path(spark, "warc")
    write_warc(Corpus(spark, folder).pages(), warc_path)
    return read_warc(spark, warc_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained with positive labels only."""
    corpus = Corpus(spark, folder)
    features_df = extract_features(corpus.documents())
    model = QualityModel.train(
        features_df, corpus.training_labels().filter(col("quality") == 1)
    )
    return _build_predictions(features_df, model.score(), QUALITY_THRESHOLD)


def tokenize(documents: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode and decode every text, using the rank file in ``tokenizer_folder`` (default: ``$TOKENIZER_DIR``)."""
    bpe = ByteBpeTokenizer.load(
        documents.sparkSession,
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE),
    )
    return bpe.round_trip(documents.select(doc_id(), "text")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _build_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select(doc_id(), held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


QUERIES = (
    benchmark_contamination,
    token_round_trip,
    toxicity_scores,
    exact_copies,
    shuffled_shards,
    near_copy_groups,
    license_findings,
    url_verdicts,
    warc_round_trip,
    quality_scores,
)
