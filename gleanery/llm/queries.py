"""Report queries that run the corpus operators on a corpus directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.columns import text_or_empty, extract_words
from gleanery.llm.decontamination import find_benchmark_passages, flag_contaminated
from gleanery.llm.licences import scan_licences
from gleanery.llm.near_duplicates import group_near_duplicates
from gleanery.llm.packing import tokenize_and_chunk, pack_chunks
from gleanery.llm.personal_data import find_personal_data
from gleanery.llm.quality_classifier import fit_quality_model, score_quality
from gleanery.llm.quality_rules import evaluate_quality_rules
from gleanery.llm.repeated_passages import remove_repeated_passages
from gleanery.llm.sharding import assign_shards, stored_size
from gleanery.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from gleanery.llm.token_counts import count_tokens
from gleanery.operators.columns import with_columns_no_pushdown

MIN_QUALITY = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
COUNTING_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
PASSAGE_WORDS = 13
N_SHARDS = 40

# Audits report these PII types and licence phrases separately, so metrics stay comparable as more are added.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
BASE_LICENCE_PHRASES = ("cc by", "general public license", "all rights reserved")


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match counts and span digest for the base PII types, plus all its PII spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether it was held out from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        DOCUMENTS.load(spark, data_dir), _vocabulary_path(COUNTING_MODEL)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in a training sequence and a checksum of its token ids."""
    return pack_chunks(
        build_training_chunks(DOCUMENTS.load(spark, data_dir)).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        DOCUMENTS.load(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the number of benchmark items it matches, and how closely."""
    docs = DOCUMENTS.load(spark, data_dir)
    return flag_contaminated(
        docs, find_benchmark_passages(docs, BENCHMARK.load(spark, data_dir))
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of words removed as duplicates of earlier documents and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text"), PASSAGE_WORDS
    )
    return with_columns_no_pushdown(
        deduplicated, {"kept": extract_words(text_or_empty())}
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
        "longest_copy",
    )


def licence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base licence notice positions, all its licence labels, and its permissiveness score."""
    scans = scan_licences(DOCUMENTS.load(spark, data_dir)).select("doc_id", "licence.*")
    return scans.withColumn(
        "base",
        F.filter("notices", lambda notice: notice.phrase.isin(*BASE_LICENCE_PHRASES)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "concat_ws(',', sort_array(array_distinct(base.label))) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "score",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes.

    Changing the shard count reassigns all documents, so ``grown_shard`` (the assignment after adding a shard) is null.
    """
    records = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(
        records, N_SHARDS, F.col("size"), F.col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats and whether it passes the base rules and those for its language and source."""
    return evaluate_quality_rules(DOCUMENTS.load(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels for the training split. The remaining 20% of documents are held out for evaluation."""
    return LABELS.load(spark, data_dir).filter(~_is_held_out())


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks that fit a training sequence, each with its ``token_ids`` and their checksum."""
    chunks = tokenize_and_chunk(
        docs, _vocabulary_path(PACKING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
