"""Columns computed from whole texts, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts of about this many bytes are worked on together; a longer text is its own batch.
BATCH_BYTES = 8_000_000


def pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of about ``BATCH_BYTES`` of text."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if size and size + (n or 0) > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def add_columns(df: DataFrame, column: str, fields: str | T.StructType,
                make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """``df`` with columns computed from the texts in ``column``.

    ``make`` is called once per task and returns a function that maps an Arrow
    string array to one sequence per field. A column of ``df`` that has the
    name of a new field, in any case, is replaced. No rows move between tasks.
    """
    fields = T.StructType.fromDDL(fields) if isinstance(fields, str) else fields
    new = {f.name.lower() for f in fields}
    at = [c.lower() for c in df.columns].index(column.lower())
    keep = [i for i, c in enumerate(df.columns) if c.lower() not in new]
    schema = T.StructType([df.schema[i] for i in keep] + list(fields))
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for part in pieces(batch, at):
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(work(part.column(at)), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + made, names)

    return df.mapInArrow(run, schema)


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with neutral column names that no added column clashes with, and the new name of each."""
    names = {c: f"_in{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Each text; a null is an empty text."""
    return [x or "" for x in texts.to_pylist()]
