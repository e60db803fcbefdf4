"""DataFrame helpers shared across the library."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabrisk.functions.literals import quoted


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``select`` and ``agg``."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def build_schema_ddl(sql_type: str, names: Iterable[str]) -> str:
    """Build a DDL schema fragment declaring several columns of the same type."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name in names)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow keeps Python workers out of the query plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def count_rows(rows: DataFrame, *by: str | Column, into: str = "n") -> DataFrame:
    return rows.groupBy(*by).agg(expr(f"count(*) AS {into}"))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return named(**{column: f"sum({quoted(column)})" for column in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def computed_once(rows: DataFrame) -> DataFrame:
    """Add a Catalyst optimization barrier using a single-row generator. Select the required columns first.

    Without it, predicate pushdown duplicates every expensive expression that a downstream filter references, and
    a long chain of projections collapses into one generated method that is too large for the JVM to compile.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def iter_row_batches(df: DataFrame, batch_size: int) -> Iterator[tuple[Row, ...]]:
    """Iterate over a DataFrame of job parameters on the driver, ``batch_size`` rows at a time."""
    return batched(df.toLocalIterator(), batch_size)
