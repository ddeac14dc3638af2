"""Access to the corpus tables and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from salesmart.workspace import scratch_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Texts turned into Python objects at once.
ROWS_AT_ONCE = 256


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def read_labels(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/labels.parquet")


def batches_of(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are Python objects at a time."""
    for batch in rows:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def map_texts(
    docs: DataFrame,
    added: str,
    make: Callable[[], Callable[[list], list[tuple]]],
    keep: tuple[str, ...] = ("doc_id",),
    also: str | None = None,
) -> DataFrame:
    """``keep`` columns of ``docs`` with columns computed from each whole text in Arrow batches.

    ``added`` declares the new columns (DDL). ``make`` runs once per task and returns the function
    from a list of texts to one tuple of new values per text; with ``also``, from pairs of that
    column and the text. Only these columns are read, so others of ``docs`` may have any name.
    """
    read = [docs[c].cast("string").alias(f"_{c}") for c in ([also] if also else []) + ["text"]]
    narrow = docs.select(*keep, *read)
    schema = ", ".join(f"`{c}` {narrow.schema[c].dataType.simpleString()}" for c in keep)
    fields = StructType.fromDDL(added)
    types = [to_arrow_type(f.dataType) for f in fields]
    n_kept = len(keep)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches_of(rows):
            given = [c.to_pylist() for c in batch.columns[n_kept:]]
            rows = compute(list(zip(*given, strict=True)) if also else given[0])
            columns = batch.columns[:n_kept]
            columns += [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *fields.names])

    return narrow.mapInArrow(run, f"{schema}, {added}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back from there.

    Smaller on disk than a checkpoint, and a lost executor costs nothing that was written.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Narrow rows, some tens of bytes each, that may be sent to every task.
MAX_SENT_ROWS = 1_000_000


def sent_if_short(listed: DataFrame) -> DataFrame:
    """Marks a stored narrow table for sending to all tasks if it is short; the count is checked."""
    short = listed.limit(MAX_SENT_ROWS + 1).count() <= MAX_SENT_ROWS
    return F.broadcast(listed) if short else listed


def join_on_ids(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Joins whole documents with a stored table of listed ``doc_id`` values.

    A short list is sent to all tasks, so texts stay where they are; the count is checked first, and
    a longer list is joined by a shuffle.
    """
    return docs.join(sent_if_short(listed), "doc_id", how)
