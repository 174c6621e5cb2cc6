"""Stored tables and results as plain Python values that compare."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F


def table(folder, name):
    """Rows as dicts, times in microseconds."""
    data = pq.read_table(f"{folder}/{name}.parquet")
    for i, field in enumerate(data.schema):
        if pa.types.is_timestamp(field.type):
            micros = data.column(i).cast(pa.timestamp("us", field.type.tz)).cast(pa.int64())
            data = data.set_column(i, field.name, micros)
    return data.to_pylist()


def rows(df):
    """Collected rows as sortable text, times in microseconds."""
    micros = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(repr(tuple(_plain(v) for v in r)) for r in df.select(*micros).collect())


def _plain(value):
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return tuple(_plain(v) for v in value) if isinstance(value, tuple) else value


def expected(found):
    return sorted(repr(tuple(f)) for f in found)
