"""Fast ids of a lower-casing BPE tokenizer that drops white space and marks the end of each word.

Such a tokenizer cuts a text into pre-tokens that never depend on each other. Its library
takes most of its time per call and per repeated word, so each pre-token is encoded
once, many in one call, and the word ends tell where the ids of each begin.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
import regex

#: Remembered words of a task, about 150 bytes each, and pre-tokens encoded in one text.
REMEMBERED_WORDS, JOINED = 600_000, 64


class WordIds:
    """Packed little-endian unsigned 32-bit ids by word, learned as texts need them."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._ids: dict[str, bytes] = {}
        described = json.loads(tokenizer)
        self._model = Tokenizer.from_str(tokenizer)
        self._model.encode_special_tokens = True  # their names in a text are ordinary text
        self._cut = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        mark, names = described["model"]["end_of_word_suffix"], described["model"]["vocab"]
        self._ends = np.zeros(max(names.values()) + 1, dtype=bool)
        self._ends[[i for name, i in names.items() if name.endswith(mark)]] = True

    def pack(self, texts: list[str]) -> list[bytes]:
        """The ids of every text."""
        words = [normalised(text).replace("\n", " ").split(" ") for text in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        self._learn(set().union(*words).difference(self._ids))
        return [b"".join(map(self._ids.__getitem__, found)) for found in words]

    def _learn(self, words: set[str]) -> None:
        known = self._ids
        cut = {word: self._cut(word) for word in words}
        parts = list(set().union(*cut.values()).difference(known))
        groups = [parts[i:i + JOINED] for i in range(0, len(parts), JOINED)]
        for group, ids in zip(groups, self._encode(map(" ".join, groups))):
            ends = (np.flatnonzero(self._ends[ids]) + 1).tolist()
            if len(ends) == len(group):
                packed, start = ids.tobytes(), 0
                for part, end in zip(group, ends):
                    known[part] = packed[4 * start:4 * end]
                    start = end
            else:  # a part that does not stay whole on its own
                known.update(zip(group, (ids.tobytes() for ids in self._encode(group))))
        for word, found in cut.items():
            if word not in known:
                known[word] = b"".join(map(known.__getitem__, found))

    def _encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self._model.encode_batch_fast(list(texts), add_special_tokens=False)]


def normalised(text: str) -> str:
    """Composed characters in lower case; unlike ``str.lower``, a final sigma is no special case."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=1)
def loaded(tokenizer: str) -> WordIds:
    """The encoder of a serialised tokenizer, kept with its remembered words for the later tasks of a worker."""
    return WordIds(tokenizer)
