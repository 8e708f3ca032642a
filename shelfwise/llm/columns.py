"""Helpers shared by the operators: new columns from Arrow batches, labelled samples, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfwise.session import scratch_dir


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the frame has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_struct(df: DataFrame, text: str, name: str, fields: str,
                  compute: Callable[[pa.Array], list]) -> DataFrame:
    """The frame with one more struct column, computed from its text column.

    ``compute`` turns an Arrow array of texts into one array for each field of
    ``fields``, in order. All other columns pass through untouched.
    """
    kind = T.StructType.fromDDL(fields)
    at, names = df.columns.index(text), kind.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(made, names)],
                                             [*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts with their 0/1 label: columns doc_id, text, label.

    At most ``limit`` labelled documents, those whose ids hash lowest, so every
    run takes the same ones. Documents that are labelled both ways, or have no
    id or no text, teach nothing and are left out; of a repeated id, one text
    counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .where("label = other").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (documents.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "label"))


def remainder(column: str, divisor: int) -> F.Column:
    """CRC-32 of the id as text, modulo the divisor: a split that does not depend on row order."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared checkpoint folder and read back.

    Cuts the lineage: what follows reads the files, also after executors are lost.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
