"""Fast ids of a byte-level BPE tokenizer whose words take one leading space along.

Such a tokenizer cuts a text into pre-tokens that never depend on each other. Its library
takes most of its time per call and per repeated word, so each pre-token is encoded
once, many in one call, and tokens that begin with white space tell where the ids of each begin.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: Remembered words of a task, about 150 bytes each; pre-tokens encoded in one text; characters cut into words at once.
REMEMBERED_WORDS, JOINED, CHARACTERS = 600_000, 64, 1 << 20
#: The pre-tokens of ASCII text that has no white space but one leading space.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ A-Za-z0-9]+").findall
#: Signs that often end a word, as pre-tokens of their own.
_MARKS = frozenset(".,;:!?")


class ByteLevelIds:
    """Packed little-endian unsigned 32-bit ids by word, learned as texts need them.

    A word is remembered with the space or line break before it; the space is left out of its key.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._ids: dict[str, bytes] = {}
        self._model = Tokenizer.from_str(tokenizer)
        self._model.encode_special_tokens = True  # their names in a text are ordinary text
        names = json.loads(tokenizer)["model"]["vocab"]
        self._begins = np.zeros(max(names.values()) + 1, dtype=bool)
        self._begins[[i for name, i in names.items() if name[0] in "ĠĊ"]] = True  # a space and a line break

    def pack(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= CHARACTERS:
                yield from self._pack(held)
                held, size = [], 0
        yield from self._pack(held)

    def _pack(self, texts: list[str]) -> Iterator[bytes]:
        words = [("\n" + text.replace("\n", " \n")).split(" ") for text in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._ids.clear()
        self._learn(set().union(*words).difference(self._ids))
        for text, found in zip(texts, words):
            try:
                yield b"".join(map(self._ids.__getitem__, found))[4:]  # without the line break put before the text
            except KeyError:  # white space beside other white space, or of another kind
                yield self._encode([text])[0].tobytes()

    def _learn(self, words: set[str]) -> None:
        known, parts, cut = self._ids, {"\n" + mark for mark in _MARKS}, []
        for word in words:
            if word.isalpha():
                parts.add(word)
                continue
            if word[-1:] in _MARKS and word[:-1].isalpha():
                parts.add(word[:-1])
                cut.append((word, word[:-1], ["\n" + word[-1]]))
                continue
            body = word.removeprefix("\n")
            if body.split() != [body]:
                continue
            if body.isalpha() or not body.isascii():
                parts.add(word)
                continue
            first, *rest = _PARTS(" " + word if body is word else body)
            first = first[1:] if body is word else "\n" + first
            rest = ["\n" + part for part in rest]
            parts.add(first)
            parts.update(rest)
            if rest:
                cut.append((word, first, rest))
        parts = list(parts.difference(known))
        groups = [parts[i:i + JOINED] for i in range(0, len(parts), JOINED)]
        for group, ids in zip(groups, self._encode([(" " + " ".join(group)).replace(" \n", "\n") for group in groups])):
            begins = np.flatnonzero(self._begins[ids]) * 4
            packed, begins = ids.tobytes(), [*begins.tolist(), 4 * len(ids)]
            known.update(zip(group, [packed[start:end] for start, end in zip(begins, begins[1:])], strict=True))
        for word, first, rest in cut:
            known[word] = known[first] + b"".join([known[part][4:] for part in rest])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, dtype="<u4") for found in self._model.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def loaded(tokenizer: str) -> ByteLevelIds:
    """The encoder of a serialised tokenizer, kept with its remembered words for the later tasks of a worker."""
    return ByteLevelIds(tokenizer)
