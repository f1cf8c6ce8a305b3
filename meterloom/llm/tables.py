"""Corpus table schemas and column expressions shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_extract_all, struct

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string, preserving the column name."""
    return coalesce(col_name, lit("")).alias(col_name)


def words() -> Column:
    """Tokenize the ``text`` column on ASCII whitespace."""
    return regexp_extract_all(null_to_empty("text"), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return the key used to join results back to documents.

    Unlike ``doc_id`` alone, it is null-safe and distinguishes different texts with the same id.
    Keys sort by id, nulls first.
    """
    # Match the stored key type exactly so that joins need no cast, which would prevent reuse of existing partitioning.
    return struct("doc_id", F.hash(null_to_empty("text"))).cast(DOCUMENT_KEY_TYPE)


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's key as ``doc``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in ``fold``, assigned deterministically by CRC-32 of its id. Null ids never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
