"""SQL with bound parameters, and reading a table from an external database.

``param_query`` runs SQL with named ``:name`` markers whose values are bound
as literals by Spark's parser, so any text is safe as a value.  Constant
folding turns ``(:v IS NULL OR col = :v)`` into a plain predicate, which
still reaches the Parquet scan.

``read_database_table`` reads a table through JDBC in parallel ranges of a
numeric column; a missing URL is an error, and the URL is never logged (it
may hold a password).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def param_query(spark: SparkSession, sql: str, params: dict | None = None) -> DataFrame:
    """``spark.sql`` with named parameters bound as values."""
    return spark.sql(sql, args=params or {})


def read_database_table(
    spark: SparkSession,
    url: str | None,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` range queries on ``partition_column``."""
    if not url:
        raise ValueError("a database URL is required to read a table from a database")
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def write_database_table(df: DataFrame, url: str | None, table: str, mode: str = "append",
                         properties: dict | None = None) -> None:
    """Append (or overwrite) ``table`` by column name through JDBC."""
    if not url:
        raise ValueError("a database URL is required to write a table to a database")
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
