"""Entropy-coded files of token ids.

Documents are written in ascending id order as independent blocks.  A block is
coded by a range asymmetric numeral system with one frequency table shared by
all blocks: token t belongs to lane t mod LANES, and all lanes advance
together.  Every CHECKPOINT steps a block notes the lanes' states and its place
in the code, so that parts of a block can be decoded in parallel; a checksum
guards each block.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, packed_rows, staged
from changelake.llm.packing import part_starts, tokenized

LANES, CHECKPOINT, SCALE = 4096, 128, 20
FILE_BLOCKS = 8
LOW = np.uint64(1 << 31)
WORD, SHIFT = np.uint64(32), np.uint64(SCALE)
BLOCK = "first_id long, position long, ids binary, lengths binary, code binary, states binary, places binary, checksum long"


@dataclass
class Frequencies:
    """Coding frequencies of all symbols; they sum to 2**SCALE and none is zero."""

    share: np.ndarray

    def __post_init__(self):
        self.share = self.share.astype(np.uint64)
        self.start = np.cumsum(self.share) - self.share
        self.symbol = np.repeat(np.arange(len(self.share), dtype=np.uint16), self.share.astype(np.int64))

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Scale corpus counts; what rounding leaves over goes to the most frequent symbol."""
        room = (1 << SCALE) - len(counts)
        share = 1 + (counts.astype(np.float64) * (room / max(1, counts.sum()))).astype(np.int64)
        share[np.argmax(share)] += (1 << SCALE) - share.sum()
        return cls(share)


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes, bytes]:
    """Code of a block, the lanes' states at each checkpoint and each checkpoint's place in the code."""
    state = np.full(LANES, LOW, np.uint64)
    groups, states = [], []
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        token = ids[step * LANES:(step + 1) * LANES]
        x, share = state[:len(token)], table.share[token]
        full = x >= (share << np.uint64(63 - SCALE))
        groups.append(x[full].astype(np.uint32))
        x[full] >>= WORD
        turn, rest = np.divmod(x, share)
        x[:] = (turn << SHIFT) + rest + table.start[token]
        if step % CHECKPOINT == 0:
            states.append(state.copy())
    groups.reverse()
    places = np.cumsum([0, *map(len, groups)], dtype=np.int64)[:-1:CHECKPOINT]
    return b"".join(g.tobytes() for g in groups), np.array(states[::-1], np.uint64).tobytes(), places.tobytes()


def decode_block(n: int, code: bytes, states: bytes, places: bytes, table: Frequencies,
                 first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of a block of ``n`` tokens, or only those from checkpoint ``first`` up to ``last``."""
    words = np.frombuffer(code, np.uint32).astype(np.uint64)
    all_states = np.frombuffer(states, np.uint64).reshape(-1, LANES)
    stop = min(n, (len(all_states) if last is None else last) * CHECKPOINT * LANES)
    begin = first * CHECKPOINT * LANES
    out = np.empty(max(0, stop - begin), np.uint16)
    if not len(out):
        return out
    state, at = all_states[first].copy(), int(np.frombuffer(places, np.int64)[first])
    for k in range(0, len(out), LANES):
        x = state[:min(LANES, len(out) - k)]
        slot = x & np.uint64((1 << SCALE) - 1)
        token = table.symbol[slot]
        out[k:k + LANES] = token
        x[:] = table.share[token] * (x >> SHIFT) + slot - table.start[token]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[at:at + len(low)]
        at += len(low)
    return out


def token_counts(tokens: DataFrame, symbols: int) -> np.ndarray:
    """How often each symbol occurs in the corpus; the driver gets one number for each symbol."""
    def count(batches):
        total = np.zeros(symbols, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16), minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["symbol", "n"])

    out = np.zeros(symbols, np.int64)
    for r in tokens.select("ids").mapInArrow(count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n")).collect():
        out[r.symbol] = r.n
    return out


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      vocabulary: str = "byte_bpe_50k.json", end_id: int = 2,
                      symbols: int = 50257, block_tokens: int = 1 << 20) -> Frequencies:
    """Encode the documents and write their ids below ``path``; returns the shared frequency table.

    ``path/blocks`` holds the blocks, ``path/frequencies`` the table.  A null
    text is empty and gives the end id alone; rows without an id come first;
    an empty table gives no blocks.  A document lies in one block, so a block
    can exceed ``block_tokens`` by its last document.
    """
    spark = docs.sparkSession
    rows = packed_rows(docs, id_col, text_col).select("id", "text")
    tokens = staged(tokenized(rows.repartitionByRange("id").sortWithinPartitions("id"), vocabulary, end_id), "tokens")
    counts = token_counts(tokens, symbols)
    table = Frequencies.of(counts)
    shared = spark.sparkContext.broadcast(table.share)
    spark.createDataFrame(pa.table({"symbol": np.arange(symbols), "share": table.share.astype(np.int64)})) \
        .coalesce(1).write.parquet(f"{path}/frequencies")
    # one small row for each partition written
    placed = tokens.join(F.broadcast(part_starts(tokens)), "part") \
        .select("id", "part", "n", "ids", (F.col("place") + F.col("before")).alias("position"))

    def encode(batches):
        own, held, size = Frequencies(shared.value), [], 0

        def block():
            ids = np.frombuffer(b"".join(r[3] for r in held), np.uint16)
            code, states, places = encode_block(ids, own)
            row = {"first_id": held[0][0], "position": held[0][4],
                   "ids": b"".join((r[0] if r[0] is not None else -1 << 63).to_bytes(8, "little", signed=True) for r in held),
                   "lengths": np.array([r[2] for r in held], np.int64).tobytes(), "code": code, "states": states,
                   "places": places, "checksum": zlib.crc32(ids.tobytes())}
            return pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for v in row.values()],
                                              names=list(row))

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                # a block holds documents that follow each other
                if held and (size >= block_tokens or r[4] != held[-1][4] + held[-1][2]):
                    yield block()
                    held, size = [], 0
                held.append(r)
                size += r[2]
        if held:
            yield block()

    # tasks read the tokens in any order; the files follow the blocks' positions
    span = FILE_BLOCKS * block_tokens
    placed.mapInArrow(encode, BLOCK).repartitionById(int(counts.sum()) // span + 1, F.expr(f"cast(position div {span} as int)")) \
        .sortWithinPartitions("position").write.parquet(f"{path}/blocks")
    return table


def read_token_files(spark, path: str) -> DataFrame:
    """Decode the files below ``path``: ``id``, ``start`` (tokens of all documents before it) and ``ids`` (16-bit).

    Fails on a block whose ids do not match its checksum.
    """
    share = np.zeros(spark.read.parquet(f"{path}/frequencies").count(), np.int64)
    for r in spark.read.parquet(f"{path}/frequencies").collect():
        share[r.symbol] = r.share
    shared = spark.sparkContext.broadcast(share)

    def decode(batches):
        table = Frequencies(shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                lengths = np.frombuffer(r["lengths"], np.int64)
                ids = decode_block(int(lengths.sum()), r["code"], r["states"], r["places"], table).tobytes()
                if zlib.crc32(ids) != r["checksum"]:
                    raise ValueError(f"damaged block at document {r['first_id']}")
                ends = np.cumsum(lengths)
                doc = np.frombuffer(r["ids"], np.int64)
                for k in range(0, len(doc), 1000):
                    a, b = (ends - lengths)[k:k + 1000], ends[k:k + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc[k:k + 1000], mask=doc[k:k + 1000] == -1 << 63), pa.array(r["position"] + a),
                         pa.array([ids[2 * x:2 * y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())],
                        names=["id", "start", "ids"])

    return spark.read.schema(BLOCK).parquet(f"{path}/blocks").mapInArrow(decode, "id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and the unsigned crc32 of the ids as 32-bit numbers."""
    def each(batch):
        wide = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in batch.column("ids").to_pylist()]
        return {"id": batch.column("id"), "start": batch.column("start"),
                "n_tokens": pa.array([len(x) // 4 for x in wide], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(x) for x in wide], pa.int64())}

    return map_batches(tokens, "id long, start long, n_tokens long, ids_crc32 long", lambda: each)
