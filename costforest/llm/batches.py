"""Row-wise text operators over Arrow batches, with bounded working memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Characters handed to one call of a slice function, unless one text is longer.
SLICE_CHARS = 1 << 21

_kept: dict[str, object] = {}


def keep_tables(name: str, build: Callable[[], object]) -> object:
    """Large tables that a Python worker keeps for its next tasks, in place of any it kept before."""
    if name not in _kept:
        drop_tables()
        _kept[name] = build()
    return _kept[name]


def drop_tables() -> None:
    """Free what ``keep_tables`` holds: workers outlive a stage, and the next one needs the memory."""
    _kept.clear()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into runs of rows of about ``limit`` characters; null texts become empty."""
    texts = batch.column(column)
    start, size, run = 0, 0, []
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        run.append(text)
        size += len(text)
        if size >= limit:
            yield batch.slice(start, i + 1 - start), run
            start, size, run = i + 1, 0, []
    if run:
        yield batch.slice(start), run


def map_texts(rows: DataFrame, column: str, keep: Sequence[str], schema: str,
              make: Callable[[], Callable[[list[str]], dict[str, Sequence]]]) -> DataFrame:
    """Append computed columns to the ``keep`` columns of every row.

    ``make`` runs once per task and returns the function that turns a list of
    texts into named columns, in the order of ``schema`` (a DDL string).  Only
    ``column`` and ``keep`` are read.
    """
    kept = rows.select(*[f"`{c}`" for c in dict.fromkeys([*keep, column])])
    added = StructType.fromDDL(schema)
    out = StructType([*[kept.schema[c] for c in keep], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        compute, arrow = make(), to_arrow_schema(out)
        for batch in batches:
            for rows_, texts in slices(batch, column):
                made = compute(texts)
                yield pa.RecordBatch.from_arrays(
                    [*[rows_.column(c).cast(arrow.field(i).type) for i, c in enumerate(keep)],
                     *[pa.array(made[f.name], arrow.field(f.name).type) for f in added.fields]],
                    schema=arrow)

    return kept.mapInArrow(run, out)
