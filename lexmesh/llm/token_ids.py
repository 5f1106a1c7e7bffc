"""Token ids of whole texts from a tokenizer file, with repeated words encoded once.

Most of a tokenizer's time goes into words it has seen before. ``TokenIds``
cuts a text where the tokenizer itself always starts a new piece (after a
letter before a non-letter, and before white space after anything else),
encodes every distinct piece once with the tokenizers library and joins the
ids. This holds for tokenizers whose pattern keeps runs of letters together and
lets white space only start a piece. Texts with characters other than printable
ASCII, tab, line ends and Latin letters are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

# Latin letters with a one-letter lower case: A-Z to U+02AF without the signs
# for multiplication and division and the dotted capital I.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ʯ"
SPACE = " \n\r\t"
_PIECES = re.compile(f"[{SPACE}]*[^{LETTERS}{SPACE}]*[{LETTERS}]+|[{SPACE}]*[^{LETTERS}{SPACE}]+|[{SPACE}]+")
_OTHER = re.compile(f"[^ -~{SPACE}{LETTERS}]")
KEPT_PIECES = 600_000
TEXTS_AT_ONCE = 500


class _Numbers(dict):
    """Numbers pieces in the order in which they first come."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TokenIds:
    """Encodes texts with a tokenizer given as the text of its JSON file."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._numbers, self._ids, self._ends = _Numbers(), array("I"), array("q", [0])

    def _learn(self) -> None:
        """Encodes the pieces that have a number but no ids yet."""
        pieces = list(islice(reversed(self._numbers), len(self._numbers) - len(self._ends) + 1))[::-1]
        for at in range(0, len(pieces), 1000):
            for encoding in self._tokenizer.encode_batch_fast(pieces[at : at + 1000], add_special_tokens=False):
                self._ids.extend(encoding.ids)
                self._ends.append(len(self._ids))

    def _forget(self) -> None:
        """Keeps the pieces that came first, among which are the frequent ones."""
        while len(self._numbers) > KEPT_PIECES:
            self._numbers.popitem()
        del self._ends[KEPT_PIECES + 1 :]
        del self._ids[self._ends[-1] :]

    def encode(self, texts: pa.Array, end_id: int = 0) -> Iterator[np.ndarray]:
        """The ids of each text (null: empty) as unsigned 32-bit integers, with
        ``end_id`` after them."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            yield from self._encode([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()], end_id)
            self._forget()

    def _encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        number = self._numbers.__getitem__
        found = [None if _OTHER.search(t) else np.fromiter(map(number, _PIECES.findall(t)), np.int64) for t in texts]
        self._learn()
        ids, ends = np.array(self._ids, np.uint32), np.array(self._ends, np.int64)
        return [self._whole(t, end_id) if p is None else self._join(p, ids, ends, end_id) for p, t in zip(found, texts, strict=True)]

    def _whole(self, text: str, end_id: int) -> np.ndarray:
        return np.array([*self._tokenizer.encode(text, add_special_tokens=False).ids, end_id], np.uint32)

    @staticmethod
    def _join(pieces: np.ndarray, ids: np.ndarray, ends: np.ndarray, end_id: int) -> np.ndarray:
        start = ends[pieces]
        length = ends[pieces + 1] - start
        after = np.cumsum(length)
        total = int(after[-1]) if len(after) else 0
        out = np.full(total + 1, end_id, np.uint32)
        out[:total] = ids[np.arange(total) + np.repeat(start - after + length, length)]
        return out


_OPEN: dict[int, TokenIds] = {}


def shared(tokenizer_json: str) -> TokenIds:
    """One encoder per tokenizer and Python worker, so that tasks share its words."""
    key = hash(tokenizer_json)
    if key not in _OPEN:
        _OPEN[key] = TokenIds(tokenizer_json)
    return _OPEN[key]


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
