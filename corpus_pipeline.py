"""Build a training mix from raw documents, removing toxic text, near duplicates, benchmark contamination and PII.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from meterloom.cli import main
from meterloom.llm import decontamination, jobs, mixing, pii, simhash, toxicity
from meterloom.llm.tables import read_table
from meterloom.operators.lineage import releasing_shuffles, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = jobs.train_toxicity_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that quote a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (0 for null text). No documents are dropped."""
    redacted = pii.redact_personal_data(docs, pii.fit_span_classifier(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights cycling through 1, 2 and 3. ``epoch`` indexes the repeats."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, transform in STAGES:
            docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    raise SystemExit(main(jobs={"run": run}, about=__doc__))
