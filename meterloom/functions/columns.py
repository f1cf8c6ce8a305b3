"""Helpers that apply to a column of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column. Column inputs are returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expensive expression.

    Spark pushes a filter below a projection by inlining the expression, but cannot do so for a generator's output.
    """
    return explode(array(expr))
