"""Rule-based and outlier-based document quality filtering, using DataFrame functions only.

Each text is scanned once and reduced to a few counts. These are transformed into approximately normal features, and
a document is rejected if it is too far from the robust centre of its (language, source) group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from meterloom.functions.numbers import is_true
from meterloom.llm.robust_distance import (
    SUPPORT_FRACTION,
    chi_square_quantile,
    fit_robust_estimates,
    with_mahalanobis_distance,
)
from meterloom.llm.tables import WORD_PATTERN, document_key, null_to_empty, words
from meterloom.operators.lineage import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
COVERAGE = 0.9999
MIN_GROUP_SIZE = 20

_NGRAM_SIZE = 5
_SYMBOL = "[#*$%&|<>]"
_GLOBAL_GROUP = "*"

# Feature expression -> standard deviation floor. Sizes use a log transform and ratios a square root transform.
_FEATURES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.13,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
}


def _hash_ngrams(tokens: Column, n: int) -> Column:
    """Return a 64-bit hash of each word n-gram. Hashes are only compared within a single text."""
    first_tokens = F.slice(tokens, 1, greatest(size(tokens) - n + 1, lit(0)))
    return transform(
        first_tokens,
        lambda token, i: xxhash64(token, *(tokens[i + j] for j in range(1, n))),
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by n-grams that occur more than once in ``windows``."""
    ngrams = col("windows")
    sorted_ngrams = col("ranked")
    starts = col("starts")
    indexed_ngrams = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("hash"), i.alias("at"))
    )
    has_repeats = size(array_distinct(ngrams)) < size(ngrams)
    df = df.withColumn("ranked", when(has_repeats, sort_array(indexed_ngrams)))

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return (get(sorted_ngrams, i - 1)["hash"] == ngram["hash"]) | (
            get(sorted_ngrams, i + 1)["hash"] == ngram["hash"]
        )

    df = df.withColumn(
        "starts", sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])
    )
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
    )
    return df.withColumn(
        "n_repeat_words",
        coalesce(aggregate(increments, lit(0), lambda acc, x: acc + x), lit(0)),
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and text statistics for each row. All counts are 0 for null text.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by a 5-gram that occurs more than once.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = docs.select("doc_id", "lang", "source", null_to_empty("text")).withColumns(
        {"words": words(), "lines": lines}
    )
    df = _with_repeated_word_count(
        df.withColumn("windows", _hash_ngrams(col("words"), _NGRAM_SIZE))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return df.select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _fit_group_estimates(
    df: DataFrame, support_fraction: float, min_group_size: int
) -> DataFrame:
    """Fit an estimate per group, falling back to the global estimate for groups with too few distinct rows."""
    feature_cols = [f"x{i}" for i in range(len(_FEATURES))]
    # Deduplicate so that a heavily duplicated document cannot dominate the estimate.
    features_df = df.select(
        explode(array("group", lit(_GLOBAL_GROUP))).alias("group"), *feature_cols
    ).distinct()
    estimates = fit_robust_estimates(
        features_df, list(_FEATURES.values()), support_fraction
    )
    has_enough_rows = col("group_rows") >= min_group_size
    fallback = (
        estimates.filter(has_enough_rows & (col("group") == _GLOBAL_GROUP))
        .drop("group")
        .first()
    )
    if fallback is None:
        return estimates.filter(has_enough_rows)
    return estimates.withColumns(
        {
            name: when(has_enough_rows, col(name)).otherwise(value)
            for name, value in fallback.asDict().items()
        }
    )


def score_quality(
    docs: DataFrame,
    coverage: float = COVERAGE,
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the output of ``compute_text_statistics`` with ``base_failed``, the squared ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than ten words (including null and empty text) or if more than 20%
    of its words are repeated. Its distance is then null. Other documents are kept unless their distance exceeds the
    ``coverage`` quantile of the chi-square distribution. A null language or source is grouped like any other value,
    and duplicate rows get the same result. If the corpus has fewer than ``min_group_size`` distinct documents, only
    the base rules apply.
    """
    stats_df = stage(compute_text_statistics(docs))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features_df = stats_df.select(
        "*",
        base_failed.alias("base_failed"),
        to_json(array("lang", "source")).alias("group"),
        *(
            when(~base_failed, expr(feature)).alias(f"x{i}")
            for i, feature in enumerate(_FEATURES)
        ),
    )
    estimates = _fit_group_estimates(
        features_df.filter(~col("base_failed")), support_fraction, min_group_size
    )
    is_outlier = is_true(
        col("distance") > chi_square_quantile(coverage, len(_FEATURES))
    )
    return with_mahalanobis_distance(features_df, estimates, len(_FEATURES)).select(
        *stats_df.columns,
        "base_failed",
        "distance",
        (~col("base_failed") & ~is_outlier).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    coverage: float = COVERAGE,
    support_fraction: float = SUPPORT_FRACTION,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their original columns."""
    join_key = struct(document_key().alias("doc"), "lang", "source").alias("doc_id")
    scored_df = score_quality(
        docs.select(join_key, "lang", "source", "text"),
        coverage,
        support_fraction,
        min_group_size,
    )
    rejected_keys = stage(scored_df.filter(~col("kept")).select("doc_id").distinct())
    return (
        docs.select(join_key, struct("*").alias("row"))
        .join(rejected_keys, "doc_id", "left_anti")
        .select("row.*")
    )
