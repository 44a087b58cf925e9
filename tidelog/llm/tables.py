"""The corpus tables of a data folder, and keys that tell their rows apart."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import session_conf, shared_dir

# A finished step's shuffle files go at once, not when the driver next collects garbage.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A document's key inside an operator: a hash of its id and text.

    It is the same however often the row is read, exists for a null id, and
    tells apart different texts under one id; exact repeats of a row share it.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read back.

    Later steps start from these files: nothing is computed twice, lost
    executors cost no earlier step, and Spark knows the table's size when it
    chooses a join.
    """
    spark, path = df.sparkSession, shared_dir(df.sparkSession, name)
    with session_conf(spark, FREE_SHUFFLES):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this run and that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
