"""Token ids of a corpus in compressed, independently readable blocks, in order of the documents.

One frequency table, counted over all tokens, serves every block. A block holds whole
documents, carries the checksum of its ids and its place in the corpus, and is decoded
on its own. Blocks are rows of Parquet files, so that writes commit as a whole on any
store and a lost task is simply run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.byte_level_ids import loaded
from starloom.llm.rans import EncodedBlock, RangeCoder, scaled_frequencies
from starloom.llm.storage import stored

#: Ids after which a block is closed; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 20
_PLACE = "shard int, block int, start long"
_RAW = f"{_PLACE}, doc_ids array<long>, sizes array<int>, ids binary, seen array<int>, counts array<long>"
_CODED = f"{_PLACE}, doc_ids array<long>, sizes array<int>, words binary, states binary, positions array<long>, crc32 long"


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in columns.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, types[kind]) for values, (_, kind) in zip(zip(*rows), fields)], names=[name for name, _ in fields])


def _raw_block(*place_and_documents, ids: bytes) -> pa.RecordBatch:
    """A block with the ids that occur in it and how often, so that counting need not read it again."""
    counts = np.bincount(np.frombuffer(ids, dtype="<u4"))
    seen = np.flatnonzero(counts)
    return _batch([(*place_and_documents, ids, seen, counts[seen])], _RAW)


def tokenize_in_order(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Raw blocks of ids in ascending order of document; each document ends with ``end_id``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = loaded(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        shard, block, start, size, held, doc_ids, sizes = TaskContext.get().partitionId(), 0, 0, 0, [], [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0), encoder.pack(text.as_py() or "" for text in batch.column(1))):
                ids += end
                held.append(ids)
                doc_ids.append(doc.as_py())
                sizes.append(len(ids) // 4)
                size += sizes[-1]
                if size >= BLOCK_TOKENS:
                    yield _raw_block(shard, block, start, doc_ids, sizes, ids=b"".join(held))
                    block, start, size, held, doc_ids, sizes = block + 1, start + size, 0, [], [], []
        if held:
            yield _raw_block(shard, block, start, doc_ids, sizes, ids=b"".join(held))

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _RAW)


def token_counts(raw: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks; as long as the largest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            ids, n = (column.flatten().to_numpy() for column in batch.columns)
            if len(ids) and ids.max() >= len(counts):
                counts = np.concatenate([counts, np.zeros(ids.max() + 1 - len(counts), dtype=np.int64)])
            np.add.at(counts, ids, n)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    found = raw.select("seen", "counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["id"]] = found["n"]
    return counts


def write_token_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text") -> tuple[DataFrame, np.ndarray]:
    """Tokenize, compress and store all documents; returns the stored blocks and the shared frequency table.

    Documents are ordered by id (NULL first, repeated ids side by side). NULL and empty
    texts hold only ``end_id``. Other columns are ignored; an empty table gives no blocks.
    """
    raw = stored(tokenize_in_order(docs, tokenizer_path, end_id, id_col, text_col))
    frequencies = scaled_frequencies(token_counts(raw))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in range(batch.num_rows):
                *place, ids = (batch.column(i)[row].as_py() for i in range(6))
                made = coder.encode(np.frombuffer(ids, dtype="<u4"))
                yield _batch([(*place, made.words.tobytes(), made.states.tobytes(), made.positions.tolist(), zlib.crc32(ids))], _CODED)

    return stored(raw.drop("seen", "counts").mapInArrow(run, _CODED), partition_by="shard"), frequencies


def read_token_blocks(blocks: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Per document in the blocks: doc_id, start (ids of all documents before it), n_tokens and the packed ids."""
    return _per_document(blocks, frequencies, "ids binary", bytes)


def token_block_index(blocks: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """As ``read_token_blocks``, with the CRC-32 of each document's ids in their place."""
    return _per_document(blocks, frequencies, "ids_crc32 long", zlib.crc32)


def _per_document(blocks: DataFrame, frequencies: np.ndarray, column: str, describe) -> DataFrame:
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
    before, starts = 0, {}
    for shard, size in sorted(totals):  # one number per shard
        starts[shard], before = before, before + size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                block = EncodedBlock(sum(row["sizes"]), np.frombuffer(row["words"], dtype=np.uint32),
                                     np.frombuffer(row["states"], dtype=np.uint64).reshape(len(row["positions"]), -1), np.array(row["positions"]))
                ids = coder.decode(block).astype("<u4").tobytes()
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of shard {row['shard']} is damaged")
                ends = np.cumsum([0, *row["sizes"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"] + starts[row["shard"]]),
                    pa.array(row["sizes"], pa.int64()), pa.array([describe(ids[a * 4:b * 4]) for a, b in zip(ends, ends[1:])])],
                    names=["doc_id", "start", "n_tokens", column.split()[0]])

    return blocks.mapInArrow(run, f"doc_id long, start long, n_tokens long, {column}")
