"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import new_work_dir


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


# Whether Spark removes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    stages before them, and several readers share the work.  What was shuffled
    for the table is removed at once, so it takes no disk from later steps.
    """
    return _written(df, new_work_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class WorkingTables:
    """Tables that an operation saves for its own steps only.  It removes them
    as soon as what it returns no longer reads them."""

    def __init__(self):
        self._made: list[tuple[SparkSession, str]] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """See :func:`saved`."""
        path = new_work_dir(df.sparkSession, name)
        self._made.append((df.sparkSession, path))
        return _written(df, path)

    def remove(self) -> None:
        """Remove the tables saved so far."""
        while self._made:
            spark, made = self._made.pop()
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


# Stands for a null document id where ids are numbers.
NO_ID = -(1 << 63)


def numbered(id_col: str) -> Column:
    """An integer id, with a null one as the smallest number of all: documents
    without an id are taken for one that comes before all others."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def given(number: str) -> Column:
    """The id that :func:`numbered` made a number of."""
    return F.nullif(F.col(number), F.lit(NO_ID))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
