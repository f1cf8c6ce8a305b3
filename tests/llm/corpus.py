"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.llm.tables import SCHEMAS

_SYLLABLES = "ka lo mi ren tas ul vé or bri sen du pfa gi ño wes ath".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB c d e\x1cf\x85g 😀 İ",
    "nul\0byte",
    " padded  words ",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "doc row origin content removed kept score spans position size target epoch salt seed group".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(
    spark: SparkSession, name: str, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        num_partitions
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, each holding its own name."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
