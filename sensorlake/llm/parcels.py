"""Arrow helpers for grouped UDFs and parcels: rows that pack all records with one shuffle key into list columns.

Packing records into parcels lets a shuffle move a few large rows instead of many small ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.llm.arrays import run_offsets, stable_argsort


def arrow_schema(ddl: str) -> pa.Schema:
    """Return the Arrow schema Spark expects from a UDF with return type ``ddl``. Requires an active Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column from the offsets and values of a ragged array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(
    key: str, shuffle_keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    """Group ``columns`` into lists, with one row per distinct shuffle key, stored in the column named ``key``."""
    order = stable_argsort(shuffle_keys)
    offsets = run_offsets(shuffle_keys[order])
    list_columns = {
        name: to_list_array(offsets, values.take(order))
        for name, values in columns.items()
    }
    return {
        key: pa.array(shuffle_keys[order[offsets[:-1]]], pa.int64()),
        **list_columns,
    }


def unpack(parcels: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array."""
    return pc.list_flatten(parcels[column]).to_numpy(zero_copy_only=False)


def parcel_sizes(parcels: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """Return the length of each list in a list column."""
    return (
        pc.list_value_length(parcels[column])
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
    )
