"""Token ids of whole texts by the tokenizers library, through a cache of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changelake.llm.common import kept_in_worker

# Words between single spaces encode alike alone and in their text.  Runs of
# spaces, and a space at the end, belong to one match of the split pattern;
# such texts are cut only at spaces that follow a printed character.
WORD_START = re.compile(r"(?<=\S)(?= )")
# Words of the older and of the newer half of a cache.
CACHED_WORDS = 400_000
# How vocabularies write a space before a word, and the end of a word.
SPACE, WORD_END = "Ġ", "</w>"


def _cut_tables() -> tuple[np.ndarray, np.ndarray]:
    """By the last two UTF-8 bytes before a place: whether a letter ends there, and whether it is no white space.

    Characters that are not told apart by two bytes count as neither, which only makes pieces longer.
    """
    letter, printed = np.zeros((256, 256), bool), np.zeros((256, 256), bool)
    printed[:, 0x21:0x7F] = True
    printed[0x80:0xC0, 0x80:0xC0] = printed[0xC3:0xE0, 0x80:0xC0] = True
    for char in map(chr, range(0x800, 0x10000)):
        if char.isspace() or char == "\u180e":
            printed[tuple(char.encode()[1:])] = False
    # A dotted capital I (U+0130) is left out: in lower case it ends with a mark, which joins what follows.
    for char in map(chr, range(0x250)):
        if char.isalpha() and char not in "ªµº\u0130":
            letter[(slice(None), ord(char)) if char.isascii() else tuple(char.encode())] = True
    return letter.ravel(), printed.ravel()


AFTER_LETTER, AFTER_PRINTED = _cut_tables()
# ASCII characters that are no letters.
BETWEEN_WORDS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut so that its pieces encode like the whole.

    Split patterns always cut between a letter and an ASCII character that is
    none, and between a printed character and a space.
    """
    at = np.flatnonzero(BETWEEN_WORDS[data])
    before = data[at - 2].astype(np.uint16) << 8 | data[at - 1]
    return at[AFTER_LETTER[before] | (data[at] == 0x20) & AFTER_PRINTED[before]]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR of the process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts as 16-bit ids, each distinct word once as long as it stays cached."""

    share = 1.0  # of CACHED_WORDS that this encoder may keep

    def __init__(self):
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts taken as they are."""
        raise NotImplementedError

    def learn(self, words: list[str]) -> None:
        """Cache the ids of words, each as it is after a space."""
        self.words.update(zip(words, self.whole([" " + w for w in words])))

    def look_up(self, words: Iterable[str]) -> None:
        """Have the ids of all ``words`` in the newer half of the cache."""
        if len(self.words) > self.share * CACHED_WORDS:
            self.words, self.older = {}, self.words
        new = [w for w in words if w not in self.words]
        self.words |= {w: self.older[w] for w in new if w in self.older}
        if new := [w for w in new if w not in self.words]:
            self.learn(new)

    def encode(self, texts: list[str]) -> list[bytes]:
        heads, rests = [], []
        for t in texts:
            if "  " in t or t.endswith(" "):
                head, *rest = WORD_START.split(t)
                rest = [w[1:] for w in rest]
            else:
                head, *rest = t.split(" ")
            heads.append(head)
            rests.append(rest)
        self.look_up(set().union(*rests))
        get = self.words.__getitem__
        return [head + b"".join(map(get, rest)) for head, rest in zip(self.whole(heads), rests)]


class WordEncoder(WordCache):
    """Encodes with a vocabulary file of the tokenizers library.

    Texts are cut into words with the space before them, and what stands
    between words.  New words of letters are encoded many at a time: each
    starts with a token that holds its space, or ends with a token that marks
    its end, whichever the vocabulary has.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.normalizer:
            self.share = 5 / 8  # normalizing takes memory of its own
        vocabulary = self.tokenizer.get_vocab()
        if len(vocabulary) > 1 << 16:
            raise ValueError("the vocabulary needs more than 16 bits an id")
        self.marks_ends = any(t.endswith(WORD_END) for t in vocabulary)
        self.border = np.zeros(1 << 16, bool)
        self.border[[i for t, i in vocabulary.items() if (t.endswith(WORD_END) if self.marks_ends else t.startswith(SPACE))]] = True

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("H", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        raw = [t.encode() for t in texts]
        ends = np.cumsum([0, *map(len, raw)])
        if not ends[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(b"".join(raw), np.uint8)
        cut = np.zeros(len(data) + 1, bool)
        cut[piece_starts(data)] = cut[ends] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.look_up(words)
        ids = pa.array([self.words[w] for w in words], pa.large_binary()).take(pieces.indices)
        _, places, found = ids.buffers()
        bounds = np.frombuffer(places, np.int64)[np.searchsorted(cuts, ends)].tolist()
        found = memoryview(found)
        return [bytes(found[a:b]) for a, b in pairwise(bounds)]

    def learn(self, words: list[str]) -> None:
        letters = [w for w in words if w[0] == " " and w[1:].isalpha()]
        for k in range(0, len(letters), 500):
            self.learn_letters(letters[k:k + 500])
        others = [w for w in words if w not in self.words]
        self.words.update(zip(others, self.whole(others)))

    def learn_letters(self, group: list[str]) -> None:
        """Cache words of letters by one call; those that can't be told apart in its ids are left out."""
        data, = self.whole(["".join(group)])
        borders = np.flatnonzero(self.border[np.frombuffer(data, np.uint16)]) + self.marks_ends
        cuts = np.union1d(borders, [0, len(data) // 2]).tolist()
        if len(cuts) == len(group) + 1:
            self.words.update((w, data[2 * a:2 * b]) for w, (a, b) in zip(group, pairwise(cuts)))


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for all tasks of a Python worker."""
    return kept_in_worker(path, lambda: WordEncoder(path))
