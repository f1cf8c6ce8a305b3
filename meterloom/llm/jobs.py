"""Corpus reporting jobs. Each job applies one operator to an entire table, without sampling or filtering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from meterloom.llm import (
    decontamination,
    language_model,
    mixing,
    pii,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from meterloom.llm.chat_digest import compute_conversation_digests
from meterloom.llm.chat_format import format_turns
from meterloom.llm.html_extraction import extract_main_text
from meterloom.llm.pii_rules import HIGH_CONFIDENCE_PII_TYPES
from meterloom.llm.tables import in_fold, null_to_empty, read_table

# (held-out fold, number of folds)
LANGUAGE_MODEL_FOLD = (2, 7)
TOXICITY_FOLD = (2, 4)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations and return checksums of the content parsed back from each."""
    return compute_conversation_digests(
        format_turns(read_table(spark, data_dir, "conversations"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights of 1, 2 and 3, and report the number of words sampled per document."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    planned_docs = mixing.with_repetitions(
        doc_sizes, mixing.plan_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes))
    )
    return planned_docs.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repetitions AS taken",
        "repetitions",
        "source",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and report removals per document."""
    docs = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of the corpus's seven folds."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(*LANGUAGE_MODEL_FOLD)
    )


def _serialise_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a checksum of the high-confidence spans."""
    docs = read_table(spark, data_dir, "documents")
    high_confidence_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(docs, pii.fit_span_classifier(docs)).select(
        "doc_id",
        *(
            _count_spans_of_kind(high_confidence_spans, kind).alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_PII_TYPES
        ),
        sha2(_serialise_spans(high_confidence_spans), 256).alias("base_sha256"),
        _serialise_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality using fixed rules and its distance from its peer group."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_docs = quality.score_quality(read_table(spark, data_dir, "documents"))
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def train_toxicity_classifier(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on three quarters of the labelled data, holding out the rest for evaluation."""
    return toxicity.train_toxicity_model(docs, labels.filter(~in_fold(*TOXICITY_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = toxicity.score_toxicity(
        docs, train_toxicity_classifier(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        in_fold(*TOXICITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps with."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)
