"""Reading text tables, saving intermediate ones, and joins that keep hot keys apart."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm.bytetext import slices
from afterhours.session import run_dir

#: A key with more than this share of all rows is hot, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001
#: Bytes of text at once for steps whose arrays take many times as much.
SMALL_BATCH = 1 << 18
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and read it back.

    Later steps then start from the written rows: a lost executor costs no recomputation
    of what came before, and several readers do not repeat it.  Rows of megabytes need a small
    ``rows_per_file`` (0: no limit), because Parquet's writer and reader hold a hundred rows and
    more of a file in memory, whatever their size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with record batches of a few megabytes, unless the session sets their size.

    By default a batch holds up to 64 MB, and every step that passes it on keeps a copy; with
    long texts that is more than executors usually have beside their heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(4 << 20))

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        # The process lives on for later tasks; they should not inherit this one's free memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(tidy, schema)


def map_text(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
             column: str = "text", size: int = 1 << 20) -> DataFrame:
    """Apply ``function`` to record batches that each hold up to ``size`` bytes of ``column``, or one longer text.

    A Python worker keeps much of the memory it once needed, and an executor has several workers,
    so steps that make large arrays take a ``SMALL_BATCH``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column, size):
            made = function(batch)
            if made is not None and made.num_rows:
                yield made

    return map_batches(df, run, schema)


def look_up(many: DataFrame, one: DataFrame, key: str, hot: DataFrame, spread: Column) -> DataFrame:
    """Left join of many rows with a table of one row per key, without gathering a hot key.

    ``hot`` holds the rows of ``one`` whose keys are hot, at most ``1 / HOT_SHARE`` of them:
    they are broadcast and their matches never leave their task.  Such rows pass through the
    shuffle of the other keys under ``spread``, a value that differs from row to row.
    """
    values = [c for c in one.columns if c != key]
    near = hot.select(F.col(key).alias("__hot"), *[F.col(c).alias(f"__near_{c}") for c in values])
    far = one.select(F.col(key).alias("__far"), *[F.col(c).alias(f"__far_{c}") for c in values])
    marked = many.join(F.broadcast(near), F.col(key) == F.col("__hot"), "left")
    marked = marked.withColumn("__at", F.when(F.col("__hot").isNull(), F.col(key)).otherwise(spread))
    joined = marked.join(far, (F.col("__at") == F.col("__far")) & F.col("__hot").isNull(), "left")
    return joined.select(*many.columns, *[
        F.when(F.col("__hot").isNull(), F.col(f"__far_{c}")).otherwise(F.col(f"__near_{c}")).alias(c) for c in values])


def hot_rows(one: DataFrame, count: str = "n") -> DataFrame:
    """Rows of a saved per-key table whose key has more than ``HOT_SHARE`` of all counted rows."""
    total = one.agg(F.sum(count)).first()[0] or 0
    return one.where(F.col(count) > total * HOT_SHARE)


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """One value per distinct (id, text): rows that share an id but not a text stay apart."""
    return F.xxhash64(F.col(id_column), F.col(text_column))
