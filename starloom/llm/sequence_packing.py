"""Tokenized documents packed into as few sequences of a fixed length as possible.

Documents are tokenized once, into a table of pieces that holds lengths and checksums but no
text. How many pieces there are of each length decides which lengths share a sequence
(``configurations``). Each piece then finds its place from its number among the pieces of
its length, so no task and no table ever holds all pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.configurations import Placement, whole_plan
from starloom.llm.storage import stored
from starloom.llm.word_ids import loaded

#: Characters tokenized in one call; a longer text is a call of its own.
CALL_CHARS = 1 << 20
#: Groups that the pieces of one length are numbered in, so that a frequent length is no single task.
GROUPS = 64
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document, of ``capacity`` tokens each but for the last."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def calls(texts: list[str]) -> Iterator[list[str]]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= CALL_CHARS:
                yield held
                held, size = [], 0
        yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = loaded(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            names, rows = iter(batch.column(0).to_pylist()), []
            for texts in calls([text or "" for text in batch.column(1).to_pylist()]):
                for packed, name in zip(encoder.pack(texts), names if texts else ()):
                    packed += end
                    for start in range(0, len(packed), 4 * capacity):
                        part = packed[start:start + 4 * capacity]
                        rows.append((name, start // (4 * capacity), start // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                                             names=[field.split()[0] for field in _PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, _PIECES)


def number_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``item``: each piece's number, from 0, among all pieces of its length."""
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)))
    sizes = grouped.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = grouped.withColumn("item", F.row_number().over(order) - 1)
    return numbered.join(starts, ["length", "part"]).withColumn("item", F.col("item") + F.col("before")).drop("part", "before")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and the ``offset`` it starts at there.

    A document is its ids and ``end_id``; NULL and empty texts hold only that. Only documents
    longer than ``capacity`` are cut. Repeated rows and rows without an id are packed like any
    others. Columns besides the two are ignored; an empty table gives no pieces.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, end_id, capacity, id_col, text_col))
    lengths = pieces.groupBy("length").count().orderBy("length").toPandas()  # at most one row per token of a sequence
    slots = Placement.of(whole_plan(lengths["length"].to_numpy(dtype=np.int64), lengths["count"].to_numpy(dtype=np.int64), capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.find(*(np.asarray(batch[name]).astype(np.int64) for name in ("length", "item")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kept = [field.split()[0] for field in _PIECES.split(", ")]
    return number_by_length(pieces).select(*kept, "item").mapInArrow(run, f"{_PIECES}, sequence_id long, offset long")
