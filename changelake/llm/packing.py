"""Packing of tokenized documents into fixed-length training sequences.

All documents are laid end to end and cut every ``length`` tokens.  A first
pass totals the tokens of each written partition; prefix sums over these
totals give every document its global position, from which each task cuts its
own documents.  Only the very last sequence needs padding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, packed_rows, staged
from changelake.llm.tokens import tokenizer_file, word_encoder


def tokenized(rows: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``part``, ``place`` (tokens before the document in its part), ``id``, ``n``, ``ids`` (16-bit, end id included)."""
    end = end_id.to_bytes(2, "little")

    def make():
        encoder, part, place = word_encoder(tokenizer_file(vocabulary)), TaskContext.get().partitionId(), 0

        def each(batch):
            nonlocal place
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            n = np.array([len(x) // 2 for x in ids], np.int64)
            places = place + np.cumsum(n) - n
            place += int(n.sum())
            return {"part": np.full(len(n), part, np.int64), "place": places, "id": batch.column("id"), "n": n,
                    "ids": pa.array(ids, pa.binary())}
        return each

    return map_batches(rows.select("id", "text"), "part long, place long, id long, n long, ids binary", make)


def part_starts(tokens: DataFrame) -> DataFrame:
    """For each part, the number of tokens in all parts before it; one row for each part."""
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
                   vocabulary: str = "word_bpe_49k.json", end_id: int = 1) -> DataFrame:
    """Cut the concatenated documents into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``id``, ``start`` (tokens of the
    document before it), ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Each document ends with
    ``end_id``, so an empty or null text gives one token; repeated rows are
    packed each; an empty table gives no rows.
    """
    tokens = staged(tokenized(packed_rows(docs, id_col, text_col), vocabulary, end_id), "tokens")
    # one small row for each partition written
    placed = tokens.join(F.broadcast(part_starts(tokens)), "part") \
        .select("id", "n", "ids", (F.col("place") + F.col("before")).alias("position"))

    def cut():
        def each(batch):
            out = {k: [] for k in ("id", "start", "ids", "doc_tokens", "sequence_id", "offset")}
            for i, n, ids, position in zip(*(batch.column(c).to_pylist() for c in ("id", "n", "ids", "position"))):
                wide, start = np.frombuffer(ids, "<u2").astype("<u4"), 0
                while start < n:
                    sequence, offset = divmod(position + start, length)
                    stop = min(n, start + length - offset)
                    for k, v in zip(out, (i, start, wide[start:stop].tobytes(), n, sequence, offset)):
                        out[k].append(v)
                    start = stop
            return {k: pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items()}
        return each

    return map_batches(placed, "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long", cut)


def sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` (32-bit, padded to ``length``) and ``n_tokens``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = pieces.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
    padding = pad_id.to_bytes(4, "little") * length
    return joined.select("sequence_id", F.substring(F.concat("ids", F.lit(padding)), 1, 4 * length).alias("ids"),
                         (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``length`` and the unsigned ``ids_crc32`` in place of their ids."""
    def each(batch):
        ids = batch.column("ids").to_pylist()
        return {c: batch.column(c) for c in ("id", "start", "doc_tokens", "sequence_id", "offset")} | {
            "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())}

    return map_batches(pieces, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
                       lambda: each)
