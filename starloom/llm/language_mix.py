"""Language identification as mixture inference over character n-grams.

Each language has a distribution over hashed runs of four bytes, learned from labelled
texts. A text is a mixture of languages: its words are drawn from them in unknown
proportions, which expectation-maximisation estimates. The set of languages is the one
with the best likelihood after a penalty per language, and the text's language is the
one with the largest share in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import TextSlice, text_slices, word_bounds

GRAM = 4
BUCKETS = 1 << 16
STEPS = 10
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_ASCII_LETTERS = np.zeros(256, dtype=bool)
_ASCII_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_LETTERS = _ASCII_LETTERS | (np.arange(256) >= 128)


def gram_buckets(texts: TextSlice) -> np.ndarray:
    """Bucket of the run of bytes that starts at each byte; BUCKETS where the run leaves its text."""
    codes = np.zeros(len(texts.data) + GRAM, dtype=np.uint32)
    codes[:len(texts.data)] = _FOLD[texts.data]
    size = len(texts.data)
    grams = codes[:size] | codes[1:size + 1] << np.uint32(8) | codes[2:size + 2] << np.uint32(16) | codes[3:size + 3] << np.uint32(24)
    buckets = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    tails = (texts.offsets[1:, None] - np.arange(1, GRAM)).ravel()
    buckets[tails[(tails >= 0) & (tails >= np.repeat(texts.offsets[:-1], GRAM - 1))]] = BUCKETS
    return buckets


def learn_languages(labelled: DataFrame, lang_col: str, text_col: str) -> tuple[list[str], np.ndarray]:
    """Languages in order of name, and per bucket the log-probability in each; a last row of zeros is for cut runs.

    Counts cover every labelled text. Their size is bounded by languages times buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                buckets = gram_buckets(texts)
                langs = np.array(batch.column(0).slice(texts.first, len(texts)).to_pylist(), dtype=object)
                lengths = np.diff(texts.offsets)
                for lang in set(langs):
                    found = np.bincount(buckets[np.repeat(langs == lang, lengths)], minlength=BUCKETS + 1)[:BUCKETS]
                    counts[lang] = counts.get(lang, 0) + found
        for lang, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(found[seen])], names=["lang", "bucket", "n"])

    rows = labelled.select(lang_col, text_col).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).mapInArrow(
        run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(names)), 0.1)
    for column, name in enumerate(names):
        own = rows[rows["lang"] == name]
        counts[own["bucket"], column] += own["n"]
    return names, np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(names))]).astype(np.float32)


def mixture(likelihood: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per text and the log-likelihood, by expectation-maximisation.

    ``likelihood`` has a row per word; the words of text i start at ``first[i]``.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.zeros(len(sizes))
    for step in range(STEPS + 1):
        parts = likelihood * np.repeat(shares, sizes, axis=0).astype(np.float32)
        words = np.maximum(parts.sum(axis=1, keepdims=True), np.float32(1e-30))
        if step == STEPS:
            total = np.add.reduceat(np.log(words[:, 0]), first)
        else:
            shares = np.add.reduceat(parts / words, first, axis=0) / sizes[:, None]
            shares /= shares.sum(axis=1, keepdims=True)
    return shares, total


def best_mixtures(likelihood: np.ndarray, first: np.ndarray, sizes: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Shares per text under the language set of the best penalised likelihood.

    Sets are nested: the languages with the largest shares in the full mixture. Each
    language beyond the first costs ``penalty`` times the logarithm of the word count.
    """
    full, total = mixture(likelihood, first, sizes, np.ones((len(sizes), likelihood.shape[1])))
    ranks = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    cost = penalty * np.log(sizes + 1)
    best, score = full, total - cost * (full.shape[1] - 1)
    for count in range(full.shape[1] - 1, 0, -1):
        if count == 1:
            only = np.take_along_axis(ranks, np.argmax(full, axis=1)[:, None], axis=1)
            shares = (ranks == only).astype(float)
            chosen = np.repeat(np.argmax(full, axis=1), sizes)
            own = np.add.reduceat(np.log(np.maximum(likelihood[np.arange(len(chosen)), chosen], np.float32(1e-30))), first)
        else:
            close = full > 0.02  # sets larger than the languages with any share cannot win
            if not (close.sum(axis=1) >= count).any():
                continue
            shares, own = mixture(likelihood, first, sizes, (ranks < count).astype(float))
        own = own - cost * (count - 1)
        better = own >= score
        best, score = np.where(better[:, None], shares, best), np.where(better, own, score)
    return best


def predict_languages(docs: DataFrame, names: list[str], table: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, the main language, that language's share of the words, and all shares above 0.

    Texts that are NULL or without a letter are ``und`` with score 0. Repeated rows and
    NULL ids pass through. Only the text is read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1), 1 << 20):
                ids, column = batch.column(0).slice(texts.first, len(texts)), batch.column(1)
                start, _, before = word_bounds(texts, _LETTERS)
                sizes = np.diff(before)
                latin = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[texts.data])])[texts.offsets]
                for i in np.flatnonzero((sizes > 0) & (np.diff(latin) == 0)):  # signs and digits beyond ASCII have such bytes, but are no letters
                    if not any(map(str.isalpha, column[texts.first + i].as_py())):
                        sizes[i] = -1
                known = np.flatnonzero(sizes > 0)
                langs, scores, mixes = [UNKNOWN] * len(texts), np.zeros(len(texts)), [""] * len(texts)
                if len(known) and names:
                    by_word = np.add.reduceat(table[gram_buckets(texts)], start, axis=0)
                    kept = np.repeat(sizes > 0, np.diff(before))
                    by_word = by_word[kept]
                    by_word = np.exp(np.maximum(by_word - by_word.max(axis=1, keepdims=True), -60))
                    counts = sizes[known]
                    shares = best_mixtures(by_word, np.cumsum(counts) - counts, counts)
                    for i, own in zip(known, shares):
                        top = int(np.argmax(own))
                        langs[i], scores[i] = names[top], min(float(own[top]), 1.0)
                        mixes[i] = ",".join(f"{names[k]}:{own[k]:.3f}" for k in np.flatnonzero(own > 0.0005))
                yield pa.RecordBatch.from_arrays([ids, pa.array(langs), pa.array(scores), pa.array(mixes)],
                                                 names=[id_col, "lang_pred", "score", "mixture"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, lang_pred string, score double, mixture string")
