"""Byte-level BPE over a rank file: encoding by segment trees, and decoding.

Each piece of text starts as single bytes.  A segment tree over its byte
positions keeps, at the root, the leftmost pair with the lowest rank.  A merge
changes three leaves (the merged pair, the pair before it and the position that
vanished), each with one logarithmic path to the root.  Pieces of similar
length advance together, one merge each at a time.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from changelake.llm.common import kept_in_worker, map_batches, packed_rows
from changelake.llm.tokens import WordCache, tokenizer_file

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 62
BATCH_BYTES = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteBpe(WordCache):
    def __init__(self, path: str):
        super().__init__()
        self.ranks = read_ranks(path)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.find = regex.compile(PATTERN).findall
        pairs = {(a << 32) | b: rank for token, rank in self.ranks.items() for k in range(1, len(token))
                 if (a := self.ranks.get(token[:k])) is not None and (b := self.ranks.get(token[k:])) is not None}
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.merged = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), -1])
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours, NONE where they do not merge; -1 is no token."""
        key = (a << 32) | b
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (a >= 0) & (b >= 0), self.merged[at], NONE)

    def merge_pieces(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, ``width`` a power of two."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        live = np.arange(width) < size[:, None]
        token = np.full((n, width + 1), -1)
        token[:, :width][live] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (n, 1))
        following[np.arange(n), size - 1] = width  # the column of no token
        before = np.tile(np.arange(-1, width), (n, 1))  # -1 wraps to that column too
        tree = np.full((n, 2 * width), NONE)

        def leaf(rows, at, a, b):
            rank = self.pair_ranks(a, b)
            return np.where(rank == NONE, NONE, rank * width + at)

        tree[:, width:] = leaf(None, np.arange(width), token[:, :width], token[:, 1:])
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2

        def update(rows, at, value):
            at = at + width
            tree[rows, at] = value
            while (at := at >> 1)[0]:
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

        rows = np.flatnonzero(tree[:, 1] < NONE) if width > 1 else np.zeros(0, np.int64)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            gone = following[rows, left]
            right = following[rows, gone]
            token[rows, left] = rank
            token[rows, gone] = -1
            following[rows, left] = right
            before[rows, right] = left
            ahead = before[rows, left]
            update(rows, gone, NONE)
            update(rows, left, leaf(rows, left, rank, token[rows, right]))
            some = ahead >= 0
            if some.any():
                r, h = rows[some], ahead[some]
                update(r, h, leaf(r, h, token[r, h], rank[some]))
            rows = rows[tree[rows, 1] < NONE]
        ids = token[:, :width]
        ends = np.cumsum((ids >= 0).sum(axis=1)).tolist()
        data = ids[ids >= 0].astype(np.uint16).tobytes()
        return [data[2 * a:2 * b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct, non-empty pieces."""
        out, by_width = {}, {}
        for p in pieces:
            if (rank := self.ranks.get(p)) is not None:
                out[p] = rank.to_bytes(2, "little")
            else:
                by_width.setdefault(1 << (len(p) - 1).bit_length(), []).append(p)
        for width, group in by_width.items():
            step = max(1, BATCH_BYTES // width)
            for k in range(0, len(group), step):
                out.update(zip(group[k:k + step], self.merge_pieces(group[k:k + step], width)))
        return out

    def whole(self, texts: list[str]) -> list[bytes]:
        found = [[p.encode() for p in self.find(t)] for t in texts]
        ids = self.encode_pieces(list(set().union(*found)))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in found]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, np.uint16).tolist()))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """``id``, the ``ids`` (16-bit) of every text, the UTF-8 bytes ``decoded`` from them, and the ids in ``decimal``, joined by commas.

    One task step does all three with one coder.  Null and empty texts have no
    ids, repeated rows stay, and an empty table gives no rows.
    """
    digits = np.array([f"{i}," for i in range(1 << 16)], "S6").view(np.uint8).reshape(-1, 6)

    def decimal(ids: bytes) -> bytes:
        chars = digits[np.frombuffer(ids, np.uint16)].ravel()
        return chars[chars != 0][:-1].tobytes()

    def make():
        path = tokenizer_file(vocabulary)
        bpe = kept_in_worker(path, lambda: ByteBpe(path))

        def each(batch):
            texts = batch.column("text")
            ids = [x for k in range(0, len(texts), 200) for x in bpe.encode(texts.slice(k, 200).to_pylist())]
            return {"id": batch.column("id"), "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(bpe.decode, ids), pa.binary()),
                    "decimal": pa.array(map(decimal, ids), pa.binary())}
        return each

    return map_batches(packed_rows(docs, id_col, text_col).select("id", "text"), "id long, ids binary, decoded binary, decimal binary", make)
