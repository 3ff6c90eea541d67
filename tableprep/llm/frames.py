"""Run array code over the text column of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableprep.llm.arrays import BLOCK_BYTES, Block, blocks

SMALL_BLOCK = 1 << 18


class Shared:
    """A value that every task reads. Its classes travel along, so this package need not be installed on the executors."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._sent, self._value = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    def __getstate__(self) -> dict:
        return {"_sent": self._sent, "_value": None}

    @property
    def value(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._sent.value)
        return self._value

    def unpersist(self) -> None:
        self._sent.unpersist()


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the DataFrame does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def fold(key: Column | str, parts: int) -> Column:
    """In which fifth (or other part) of all ids an id falls: crc32 of its text, modulo parts."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(0))


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def per_document(
    df: DataFrame,
    measure: Callable[[Block, pa.RecordBatch], Sequence[np.ndarray]],
    fields: str,
    text: str = "text",
    keep: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """The kept columns and one value per document for each field.

    measure gets a block of documents and the batch rows they come from, and
    returns one array per field. It sees all kept columns in the batch. Blocks
    are small and handed on one by one, so a task needs little memory.
    """
    keep = list(keep)
    added = T.StructType.fromDDL(fields)
    source = df.select(*keep, F.col(text).alias("\0text"))
    schema = T.StructType([source.schema[i] for i in range(len(keep))] + added.fields)

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(len(keep)), SMALL_BLOCK):
                rows = batch.slice(block.rows.start, block.docs)
                new = [_array(x) for x in measure(block, rows)]
                yield pa.RecordBatch.from_arrays(rows.columns[: len(keep)] + new, names=schema.names)

    return source.mapInArrow(run, schema)


def per_entry(
    df: DataFrame,
    find: Callable[[Block, pa.RecordBatch], Sequence[np.ndarray]],
    fields: str,
    text: str = "text",
    keep: Iterable[str] = ("doc_id",),
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Any number of rows from each block of documents: find returns one array per field, all equally long."""
    keep = list(keep)
    schema = T.StructType.fromDDL(fields)
    source = df.select(*keep, F.col(text).alias("\0text"))

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column(len(keep)), size):
                found = find(block, batch.slice(block.rows.start, block.docs))
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([_array(x) for x in found], names=schema.names)

    return source.mapInArrow(run, schema)
