"""Runs numpy code over the texts of a DataFrame and keeps its other columns as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderpulse.llm.words import SLICE_BYTES, slices
from orderpulse.session import new_work_dir

#: Gets a slice of rows, returns the values of the added columns in their order.
SliceFunction = Callable[[pa.RecordBatch], list]


def add_columns(df: DataFrame, function: SliceFunction, added: str, drop: tuple[str, ...] = (),
                text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """``df`` without ``drop``, with the columns that ``function`` computes for each slice of rows.

    ``added`` is their schema as DDL; an added column replaces an input column of its name.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in drop and f.name not in new.names]
    schema = T.StructType(kept + list(new))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, size):
                values = function(part)
                columns = [part.column(part.schema.get_field_index(f.name)).cast(arrow.field(i).type)
                           for i, f in enumerate(kept)]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, arrow.field(len(kept) + i).type)
                            for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)


def emit_rows(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text") -> DataFrame:
    """Any number of rows for each slice of rows: ``function`` returns their columns by name."""
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values = function(part)
                yield pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, fields)


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """An Arrow list column: consecutive runs of ``values``, of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a collected column as numpy arrays."""
    found = []
    for chunk in column.chunks:
        edges = np.concatenate([[0], np.cumsum(np.asarray(chunk.value_lengths()))])
        values = chunk.flatten().to_numpy()
        found += [values[a:b] for a, b in zip(edges[:-1], edges[1:])]
    return found


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, and safe when executors are lost."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
