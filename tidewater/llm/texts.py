"""Run a function over the whole texts of a document table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def map_rows(
    df: DataFrame, rows: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str, out_rows: int = 2000
) -> DataFrame:
    """Replace the rows of ``df`` by what ``rows`` yields for them, as a frame of ``schema``.

    ``rows`` receives an iterator over one task's rows as tuples and is called once per task,
    so that it can keep a model or a cache.  Output leaves in batches of ``out_rows``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incoming = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        held: list[tuple] = []
        for row in rows(incoming):
            held.append(row)
            if len(held) >= out_rows:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


_TEXTS = 1000  # described at a time


def add_columns(
    docs: DataFrame, text: str, describe: Callable[[list[str | None]], Iterable[tuple]], schema: str, keep: list[str]
) -> DataFrame:
    """The columns ``keep`` of every row and the columns ``schema`` that ``describe`` finds for its text.

    ``describe`` gets the texts of a batch and gives one tuple for each.  A kept column with the
    name of a new one is replaced.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in keep if c not in new.names]
    arrow = to_arrow_schema(new)

    sent = kept if text in kept else [*kept, text]  # a long text is sent once
    place = sent.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                found = zip(*describe(part.column(place).to_pylist()))
                values = [pa.array(c, f.type) for c, f in zip(found, arrow)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *values], names=[*kept, *new.names])

    chosen = docs.select(*sent)
    return chosen.mapInArrow(run, StructType([*docs.select(*kept).schema, *new]))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
