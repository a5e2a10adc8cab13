"""Applying a function of whole texts to a DataFrame, one bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .chunk_table import blocks


def map_texts(rows: DataFrame, keep: Sequence[str | Column], text: str, added: str,
              prepare: Callable[[], Callable[[list], Sequence[Sequence]]], block_chars: int = 1 << 22) -> DataFrame:
    """``keep`` columns of every row plus the ``added`` ones (a DDL schema).

    ``prepare`` runs once per task and returns the function that maps a list of
    texts, nulls included, to one list per added column. It gets about ``block_chars``
    characters at a time.
    """
    kept = rows.select(*keep)
    # A text that is kept anyway is sent to Python once.
    sent = text in kept.columns
    source = kept if sent else rows.select(*keep, F.col(text).alias("__text"))
    at, width = kept.columns.index(text) if sent else len(kept.columns), len(kept.columns)
    names = [part.split()[0] for part in added.split(",")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for part in blocks(texts, block_chars):
                own = [c.slice(part.start, part.stop - part.start) for c in batch.columns[:width]]
                values = [pa.array(v) for v in compute(texts[part])]
                yield pa.RecordBatch.from_arrays([*own, *values], names=[*batch.schema.names[:width], *names])

    return source.mapInArrow(run, schema)
