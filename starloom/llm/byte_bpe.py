"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank vocabulary.

The vocabulary (one base64 token and its rank per line) is serialised as a sentencepiece
BPE model: every byte becomes one stand-in character, a piece's score is its negative
rank, and normalisation is switched off. Merging the best-scored pair first then equals
merging the lowest rank first. Texts are cut into pre-tokens, each is encoded on its
own, and ids decode through the inverse byte mapping.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

#: The pre-token pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces in each of the two generations a task remembers, about 150 bytes each.
REMEMBERED_PIECES = 400_000
_CUT = re.compile(r"(?<=\S) (?=\S)")


def stand_ins(token: bytes) -> str:
    """The token with each byte as the character 256 places above it, none of which is white space."""
    pairs = bytearray(b"\0\1" * len(token))
    pairs[::2] = token
    return pairs.decode("utf-16-le")


def original_bytes(piece: str) -> bytes:
    """Inverse of ``stand_ins``."""
    return piece.encode("utf-16-le")[::2]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, payload: bytes) -> bytes:
    """A length-delimited protocol buffer field."""
    size, head = len(payload), bytearray([number << 3 | 2])
    while size > 127:
        head.append(size & 127 | 128)
        size >>= 7
    return bytes(head) + bytes([size]) + payload


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``; one unused unknown piece follows."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    pieces = [piece(stand_ins(token), -rank, 1) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, 2))
    trainer = _field(2, b"\x18\x02")  # model_type: BPE
    # add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces are off
    normalizer = _field(3, _field(1, b"identity") + b"\x18\x00\x20\x00\x28\x00")
    return b"".join(pieces) + trainer + normalizer


class PieceIds(dict):
    """Packed 32-bit ids of text pieces, encoded on first use.

    Texts are cut at every space that has no other white space beside it. Pre-token
    patterns that bind at most one leading space to a word always break there, so a
    piece and its leading space encode alike alone and in place.
    """

    def __init__(self, encode: Callable[[str], list[int]], limit: int = REMEMBERED_PIECES):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise KeyError(piece)
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        ids = self[piece] = self._older.get(piece) or self.pack_whole(" " + piece)
        return ids

    def pack_whole(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def pack(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self.pack_whole(first) + b"".join(map(self.__getitem__, rest))
            except KeyError:  # a space beside other white space
                pass
        first, *rest = _CUT.split(text)
        last = self.pack_whole(" " + rest.pop()) if rest else b""
        return self.pack_whole(first) + b"".join(map(self.__getitem__, rest)) + last


class ByteBpe:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(pattern).findall
        self._bytes = [original_bytes(self._model.id_to_piece(i)) for i in range(self._model.get_piece_size() - 1)]
        self._pieces = PieceIds(self._encode_whole)

    def _encode_whole(self, text: str) -> list[int]:
        encode = self._model.encode
        return [i for part in self._split(text) for i in encode(stand_ins(part.encode()))]

    def encode(self, text: str) -> bytes:
        return self._pieces.pack(text)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I")))


@functools.lru_cache(maxsize=1)
def loaded(model: bytes) -> ByteBpe:
    """The encoder of a serialised model, kept with its remembered pieces for the later tasks of a worker."""
    return ByteBpe(model)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the number of tokens, the packed ids, and the bytes decoded from them.

    NULL and empty texts have no tokens. Repeated rows and NULL ids pass through; other
    columns are ignored. Rows are independent, so there is no shuffle, and a task holds
    one batch of texts at a time.
    """
    return _per_text(docs, ranks_path, id_col, text_col, "n_tokens long, ids binary, decoded binary",
                     lambda ids, decoded: (len(ids) // 4, ids, decoded))


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_and_decode``, with SHA-256 digests in place of the ids and the decoded bytes."""
    return _per_text(docs, ranks_path, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))


def _per_text(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, columns: str,
              describe: Callable[[bytes, bytes], tuple]) -> DataFrame:
    model = serialise_model(read_ranks(ranks_path))  # about 25 bytes per vocabulary entry
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):  # bounds the ids held at once
                part = batch.slice(start, 500)
                rows = []
                for text in part.column(1):
                    ids = bpe.encode(text.as_py() or "")
                    rows.append(describe(ids, bpe.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, zip(*rows))], names=[id_col, *(c.split()[0] for c in columns.split(", "))])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {columns}")


def ranks_file(folder: str | None = None) -> str:
    """The 50k rank file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
