"""Helpers for applying Python functions to a column as Arrow UDFs, with bounded memory use."""

import io
import math
import os
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fiberbooks.sources.files import Folder
from fiberbooks.sources.scratch import scratch_path

# Python objects use far more memory than Arrow data, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def python_column(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[Any], Any]],
    column: Column,
    return_type: str,
) -> Column:
    """Apply a Python function to each value of `column`, returning a column of `return_type`.

    `func_factory` creates the function once per task, so it can hold caches. Struct results are returned as tuples.
    """

    def make_batch_func() -> Callable[[list], list]:
        func = func_factory()
        return lambda values: [func(item) for item in values]

    return batch_column(spark, make_batch_func, column, return_type)


def batch_column(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[list], list]],
    column: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like `python_column`, but the function maps a non-empty list of values to a list of results."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def make_arrow_func() -> Callable[[pa.Array], pa.Array]:
        func = func_factory()
        return lambda values: pa.array(func(values.to_pylist()), arrow_type)

    return arrow_column(spark, make_arrow_func, column, return_type, slice_bytes)


def arrow_column(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    column: Column,
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Like `python_column`, but the function maps an Arrow array of about `slice_bytes` to one of the same length."""
    ship_package(spark.sparkContext)

    @arrow_udf(DataType.fromDDL(return_type))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func_factory(), slice_batches(batches, slice_bytes))

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return compute.asNondeterministic()(column)


def slice_batches(
    batches: Iterator[Batch], slice_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split each batch evenly by row count into slices of at least one row, averaging up to `slice_bytes`."""
    for batch in filter(len, batches):
        rows_per_slice = math.ceil(len(batch) / (1 + batch.nbytes // slice_bytes))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


@cache
def ship_package(context: SparkContext) -> None:
    """Zip this package and distribute it to the executors, so they can import it without the driver's checkout."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, scratch_path(spark, "package"))
    archive_name = f"{package_dir.name}-modules.zip"
    folder.create_file(archive_name, buffer.getvalue())
    context.addPyFile(folder.path(archive_name))
