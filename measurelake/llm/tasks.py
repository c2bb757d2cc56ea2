"""Helpers for running NumPy code inside Spark tasks, on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import measurelake
from measurelake.llm import arrays
from measurelake.llm.texts import Texts
from measurelake.session import session_options
from measurelake.storage import files
from measurelake.storage.workspace import Workspace

BATCH_BYTES = 8 * 1024 * 1024
BLOCK_BYTES = 2 * 1024 * 1024

INT, LONG = pa.int32(), pa.int64()
INTS, LONGS = pa.list_(INT), pa.list_(LONG)
SPANS = pa.list_(pa.struct({"start": LONG, "end": LONG}))

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_contexts_with_package = WeakSet()


def configure_session(spark: SparkSession) -> None:
    """Set a default Arrow batch size and ship this package to the executors.

    Spark and Python both hold several copies of a batch, so batches of whole documents are kept
    small, unless the session already sets a batch size.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors even if it is only installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(measurelake.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = Workspace(spark, "code").path("measurelake-tasks.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage, where it survives executor loss.

    Upstream shuffle files are deleted immediately rather than at the next garbage collection.
    """
    with session_options(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return Workspace(rows.sparkSession, label).store("rows", rows)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    configure_session(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: (
            batch for table in function(batches) for batch in table.to_batches()
        ),
        from_arrow_schema(schema),
    )


def map_blocks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.Table],
    schema: pa.Schema,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to blocks of rows with a bounded total ``text`` size."""

    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            yield from (
                function(batch[block])
                for block in iter_block_slices(batch["text"], block_bytes)
            )

    return map_partitions(rows, apply_to_blocks, schema)


def per_group(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    configure_session(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda group: function(group), from_arrow_schema(schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    configure_session(left.sparkSession)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda lhs, rhs: function(lhs, rhs), from_arrow_schema(schema)
    )


def build_table(schema: pa.Schema, **columns) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows, each exceeding ``block_bytes`` by at most its last text."""
    starts = arrays.sizes_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[
        :-1
    ]
    split_points = np.flatnonzero(np.diff(starts // block_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def make_text_udf(
    function: Callable[..., pa.Array],
    return_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function mapping a :class:`Texts` per column to a value per row."""
    configure_session(SparkSession.active())

    def apply_to_blocks(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(Texts.of(column[block]) for column in columns)).cast(return_type)
            for block in iter_block_slices(columns[0], block_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain memory Arrow has freed.
        pa.default_memory_pool().release_unused()
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    return arrow_udf(apply_to_blocks, from_arrow_type(return_type))
