"""Tables with one current row per key, kept as plain Parquet with one partition per batch.

A batch appends only the rows it changed, under ``batch_id=<n>``.  The current
table is the newest row of every key.  A batch that runs again after a failure
reads only the batches before it, so it appends the same rows once more, and
of equal rows one counts.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


class KeyedTable:
    """The table under ``path``, new or existing; without ``key`` it has a single current row."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: list[str]):
        self.spark, self.path, self.key = spark, path, key
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = fields.names
        self.schema = StructType([*fields.fields]).add("batch_id", LongType())
        # an empty batch makes the folder, so that a new table can be read like any other
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy("batch_id").parquet(path)

    def history(self, before: int | None = None) -> DataFrame:
        """All rows ever appended, with their ``batch_id``; with ``before``, those of earlier batches."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if before is None else rows.filter(F.col("batch_id") < before)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row of every key, or what it was before a batch."""
        values = [c for c in self.columns if c not in self.key]
        newest = self.history(before).groupBy(*self.key).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return newest.select(*(F.col(c) if c in self.key else F.col("_row")[c].alias(c) for c in self.columns))

    def next_batch(self) -> int:
        last = self.history().agg(F.max("batch_id")).first()[0]
        return 0 if last is None else last + 1

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Adds the new rows of the keys that a batch changed, one for each."""
        rows = changed.select(*self.columns, F.lit(batch_id).cast("long").alias("batch_id"))
        rows.write.mode("append").partitionBy("batch_id").parquet(self.path)

    def add(self, amounts: DataFrame, batch_id: int) -> None:
        """Adds numbers to the current row of their key; a new key starts from zero."""
        touched = self.read(batch_id).join(amounts.select(*self.key).distinct(), self.key, "left_semi")
        sums = [F.sum(c).alias(c) for c in self.columns if c not in self.key]
        self.append(touched.unionByName(amounts).groupBy(*self.key).agg(*sums), batch_id)


class RowSet(KeyedTable):
    """A table of distinct rows, all of whose columns are the key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, [])
        self.key = self.columns

    def read(self, before: int | None = None) -> DataFrame:
        return self.history(before).select(*self.columns).distinct()

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The distinct ``rows`` that no batch before this one has."""
        return rows.select(*self.columns).distinct().join(self.history(batch_id), self.columns, "left_anti")
