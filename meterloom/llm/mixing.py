"""Mix sources to target weights, using DataFrame functions only.

A word budget is allocated to sources by weight. Each source is capped at a maximum number of epochs, and any
excess is redistributed to the others (water-filling). A source contributes all its documents for a whole number
of epochs, plus a partial epoch sampled in seeded hash order to get as close as possible to its target.

The result is a plan with one row per source. Documents are joined to it, which avoids sorting their text.
A null source is treated like any other source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterloom.functions.numbers import finite, is_true, zero_if_null, total
from meterloom.llm.tables import words
from meterloom.operators.joins import join_lookup
from meterloom.operators.lineage import stage
from meterloom.operators.ordering import with_global_row_number

MAX_EPOCHS = 3.0
SEED = 42

# Word counts are aggregated into 4,096 hash buckets, so only the bucket containing a source's cutoff is sorted.
_BUCKET_SHIFT = 63 - 12


def _source_join_key() -> Column:
    """Return ``source`` as a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: Column, id_column: str) -> Column:
    return shiftrightunsigned(xxhash64(seed, id_column), 1)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words, staged to avoid recomputation."""
    return stage(
        docs.select("doc_id", "source", size(words()).cast("bigint").alias("size"))
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked_sources = with_global_row_number(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", lit(list(cycle))[cycle_index].alias("weight")
    )


def _water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, iteratively redistributing capped sources' excess budget by weight."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            count_if(is_capped),
            total(cap, is_capped),
            total(weight, ~is_capped),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count


def _cumulative_words_before(order_by: str) -> Column:
    preceding_rows = (
        Window.partitionBy("origin")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum("size").over(preceding_rows))


def _find_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame, seed: int
) -> DataFrame:
    """Find each source's inclusive hash threshold, ``last_draw``, whose sample is closest to ``wanted`` words."""
    hashed_docs = doc_sizes.select(
        _source_join_key(), "size", _sampling_hash(lit(seed), "doc_id").alias("draw")
    )
    hashed_docs = hashed_docs.withColumn("slice", shiftright("draw", _BUCKET_SHIFT))
    buckets = (
        hashed_docs.groupBy("origin", "slice")
        .agg(F.sum("size").alias("size"))
        .join(remainders, "origin")
    )
    buckets = buckets.withColumn(
        "wanted", col("wanted") - _cumulative_words_before("slice")
    )
    cutoff_buckets = buckets.filter("wanted > 0 AND wanted <= size").drop("size")
    candidates = join_lookup(
        hashed_docs, cutoff_buckets, ["origin", "slice"], spread_by="draw"
    )
    candidates = candidates.groupBy("origin", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    candidates = candidates.withColumn(
        "fits", _cumulative_words_before("draw") + col("size") / 2 < col("wanted")
    )
    threshold = coalesce(F.max(when(col("fits"), col("draw"))), F.min("draw") - 1)
    return candidates.groupBy("origin").agg(threshold.alias("last_draw"))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Build a per-source sampling plan for a budget of ``share`` times the total word count.

    ``doc_sizes`` comes from ``compute_document_sizes``, and ``weights`` has ``source`` and ``weight`` columns.
    A source with no words or no positive, finite weight contributes nothing. If the sources cannot fill the
    budget, each contributes ``max_epochs`` epochs. A source deviates from its target by at most half a document.
    """
    weights = (
        weights.filter(finite("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = doc_sizes.groupBy(_source_join_key()).agg(
        F.sum("size").alias("source_size")
    )
    sources = stage(sources.join(weights, "origin", "left").fillna(0.0, "weight"))
    whole_epochs = zero_if_null(floor(try_divide("target", "source_size")))
    sources = _water_fill(sources, share, max_epochs).withColumns(
        {"whole_epochs": whole_epochs, "seed": lit(seed)}
    )
    remainders = sources.selectExpr(
        "origin", "target - whole_epochs * source_size AS wanted"
    )
    return stage(
        sources.join(
            _find_sampling_thresholds(doc_sizes, remainders, seed), "origin", "left"
        )
    )


def with_repetitions(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's ``repetitions`` under ``plan``, along with its source's ``source_size`` and ``target``.

    Rows with the same ``doc_id`` and source, including null ids, get the same sampling decision.
    """
    keyed_docs = docs.select(_source_join_key(), struct("*").alias("row"))
    planned_docs = join_lookup(keyed_docs, plan, "origin", spread_by="row.doc_id")
    in_partial_epoch = is_true(
        _sampling_hash(col("seed"), "row.doc_id") <= col("last_draw")
    )
    row = (
        col("row")
        .withField("source_size", col("source_size"))
        .withField("target", col("target"))
    )
    row = row.withField(
        "repetitions", col("whole_epochs") + in_partial_epoch.cast("int")
    )
    return planned_docs.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed corpus, with one row per document repetition and a 1-based ``epoch`` column."""
    plan = plan_mix(compute_document_sizes(docs), weights, share, max_epochs, seed)
    planned_docs = with_repetitions(
        docs.select("doc_id", "source", struct("*").alias("document")), plan
    )
    exploded_docs = planned_docs.filter("repetitions > 0").selectExpr(
        "document", "explode(sequence(1, repetitions)) AS epoch"
    )
    return exploded_docs.select(
        col("document").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")
