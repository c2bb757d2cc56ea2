"""Serialization of numeric lists as binary blobs for transfer between tasks.

Spark converts, compares and stores arrays element by element, but handles a binary value as a unit.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from measurelake.llm import arrays
from measurelake.llm.tasks import build_table
from measurelake.llm.texts import Texts

BLOB = pa.binary()


def of(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode flat values and their offsets as one blob per list."""
    return Texts(
        np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
    ).to_arrow()


def contents(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a blob column into flat values and per-blob counts. Nulls are treated as empty."""
    blobs = Texts.of(column)
    return (
        np.require(blobs.data.view(dtype), requirements="A"),
        blobs.sizes // dtype().itemsize,
    )


@dataclass(frozen=True)
class BlobLayout:
    """Converts between the in-task schema ``lists`` and its blob-encoded form outside the task."""

    lists: pa.Schema

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            f.with_type(BLOB) if pa.types.is_list(f.type) else f for f in self.lists
        )

    def table(self, **columns) -> pa.Table:
        table = build_table(self.lists, **columns)
        for name in self._kinds():
            offsets = arrays.sizes_to_offsets(arrays.sizes_of(table[name]))
            columns[name] = of(offsets, arrays.flatten_lists(table[name]))
        return build_table(self.schema, **columns)

    def opened(self, table: pa.Table) -> pa.Table:
        columns = dict(zip(table.column_names, table.columns))
        for name, dtype in self._kinds().items():
            values, sizes = contents(table[name], dtype)
            columns[name] = arrays.lists(arrays.sizes_to_offsets(sizes), values)
        return pa.table(columns)

    def _kinds(self) -> dict[str, type]:
        list_fields = (field for field in self.lists if pa.types.is_list(field.type))
        return {
            field.name: field.type.value_type.to_pandas_dtype() for field in list_fields
        }
