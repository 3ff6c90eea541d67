"""Hooks for users' own Python functions.

Built-in expressions are always faster; these are for logic they cannot
express. Row functions run one value at a time in a Python worker, batch
functions get a pandas Series per Arrow batch, and generators turn one row
into zero or more records. All run on the executors, and the functions are
pickled by value, so they need not be importable there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructType, _parse_datatype_string

from tableprep.functions.masking import MASK_STARS, mask_value

def _type(t: DataType | str) -> DataType:
    return _parse_datatype_string(t) if isinstance(t, str) else t


def row_function(fn: Callable, return_type: DataType | str = StringType()) -> Callable[..., Column]:
    """A row-at-a-time user function (``udf``)."""
    return F.udf(fn, _type(return_type))


def batch_function(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str = StringType()) -> Callable[..., Column]:
    """A vectorized user function, pandas Series in and out (``pandas_udf``)."""
    return F.pandas_udf(fn, _type(return_type))


def map_column(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: DataType | str = StringType(),
    vectorized: bool = False,
) -> DataFrame:
    """Replace ``column`` by ``fn`` applied to it, keeping its position."""
    wrap = batch_function if vectorized else row_function
    return df.withColumn(column, wrap(fn, return_type)(F.col(column)))


def flat_map(df: DataFrame, generator: Callable[[dict], Iterator[dict]], schema: StructType | str) -> DataFrame:
    """Run ``generator`` on every row (as a dict); each yielded dict is a record.

    Runs per partition over Arrow batches with ``mapInArrow``, so rows stream
    through the Python worker without a shuffle.
    """
    out_schema = _type(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [rec for row in batch.to_pylist() for rec in generator(row)]
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


# The phone mask as user functions: the row version equals the native mask,
# the batch version is the variant with no length test.
mask_phone_row = F.udf(mask_value, StringType())


def _mask_batch(s: pd.Series) -> pd.Series:
    # Arrow kernels slice by code point over the whole batch, with no Python
    # loop per value.
    values = pa.Array.from_pandas(s, type=pa.string())
    keep = pc.fill_null(pc.greater(pc.utf8_length(values), 0), False)
    masked = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(values, 0, 1), MASK_STARS, pc.utf8_slice_codeunits(values, -1), ""
    )
    return pc.if_else(keep, masked, pa.scalar(None, pa.string())).to_pandas()


mask_phone_batch = F.pandas_udf(_mask_batch, StringType())
