"""Packed sequences: every token once and in place, ids as the tokenizer library gives them, few sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.configurations import Placement, whole_plan
from starloom.llm.sequence_packing import pack_documents
from starloom.llm.word_ids import WordIds

SCHEMA = "doc_id long, text string, length int, item string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")


def test_documents_fill_sequences_without_gaps(spark, tokenizer_path):
    random.seed(3)
    texts = [" ".join(random.choice(["Sun", "moon's", "42", "ΟΔΟΣ", "rain,"]) for _ in range(random.randrange(60))) for _ in range(150)]
    rows = [*enumerate(texts), (150, None), (151, ""), (None, "no id"), (152, "word " * 700), (3, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)
    got = pack_documents(docs, tokenizer_path, end_id=1, capacity=100).toPandas()

    library = Tokenizer.from_file(tokenizer_path)
    want = []
    for name, text in rows:
        ids = ids_of(library, text)
        want += [(name, i // 100, i, len(ids[i:i + 100]), zlib.crc32(ids[i:i + 100].tobytes())) for i in range(0, len(ids), 100)]
    found = [(None if r.doc_id != r.doc_id else int(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got.itertuples()]
    assert sorted(found, key=str) == sorted(want, key=str)

    for _, held in got.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum().tolist()[:-1]] and held["length"].sum() <= 100
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 100 + 1


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path, 1).count() == 0


@pytest.mark.parametrize("sizes", [[5], [50] * 30, [34] * 10 + [66] * 10, list(range(1, 101)) * 5, [3] * 1000 + [97] * 7])
def test_plans_hold_every_item_once_in_few_containers(sizes):
    counts = np.bincount(sizes)
    lengths = np.flatnonzero(counts)
    plan = whole_plan(lengths, counts[lengths], 100)
    held = np.zeros_like(counts)
    for times, inside in plan:
        assert sum(inside) <= 100
        np.add.at(held, inside, times)
    assert (held == counts).all()
    assert sum(times for times, _ in plan) <= 1.02 * sum(sizes) / 100 + 1
    slots = Placement.of(plan)
    places = {(*map(int, slots.find(np.array(n), np.array(i))),) for n in lengths for i in range(counts[n])}
    assert len(places) == len(sizes)


def test_word_ids_equal_the_library(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        ours = WordIds(file.read())
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = True
    random.seed(5)
    signs = [*"abXYZ'’sStTdD019 \n\t\r\x1c\x85\xa0　.,!?-éÉ́İıΣσςŒßẞ½²中日‍😀\x00가ﬁſK", "<|endoftext|>", "IT'S", "ΟΔΟΣ "]
    texts = ["".join(random.choice(signs) for _ in range(random.randrange(15))) for _ in range(5000)]
    assert ours.pack(texts) == [ids_of(library, text)[:-1].tobytes() for text in texts]
