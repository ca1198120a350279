import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from changelake.llm.queries import token_output
from changelake.llm.token_files import CHECKPOINT, LANES, Frequencies, decode_block, encode_block, read_token_files, write_token_files
from tests.llm.test_packing import ODD, reference


@pytest.mark.parametrize("n", [0, 1, LANES, LANES + 7, LANES * CHECKPOINT * 2 + 333])
def test_block_round_trip(n):
    ids = np.random.default_rng(n).geometric(0.02, n).clip(0, 499).astype(np.uint16)
    table = Frequencies.of(np.bincount(ids, minlength=500))
    code, states, places = encode_block(ids, table)
    assert np.array_equal(decode_block(n, code, states, places, table), ids)
    if n > LANES * CHECKPOINT:
        half = LANES * CHECKPOINT
        assert np.array_equal(decode_block(n, code, states, places, table, 1), ids[half:])
        assert np.array_equal(decode_block(n, code, states, places, table, 1, 2), ids[half:2 * half])
        assert len(code) < 0.9 * n  # about 7 bits a symbol


def check(spark, root):
    whole, start = reference("byte_bpe_50k.json"), 0
    got = {r.doc_id: r for r in token_output(spark, root).collect()}
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert len(got) == len(docs)
    for i, text in docs:
        ids = [*whole(text or ""), 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_files_hold_every_id(spark, odd_root, make_docs):
    check(spark, odd_root)
    check(spark, make_docs([*ODD, None]))


def test_empty_table_repeated_and_missing_ids(spark, tmp_path):
    docs = spark.createDataFrame([(3, "b"), (3, "b"), (None, "a")], "doc_id long, text string")
    write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    write_token_files(docs, str(tmp_path / "some"), block_tokens=1)
    assert [(r.id, r.start) for r in read_token_files(spark, str(tmp_path / "some")).orderBy("start").collect()] == [(None, 0), (3, 2), (3, 4)]


def test_files_follow_the_ids(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"word{i} " * (1 + i * i)) for i in range(60)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(docs, str(tmp_path / "files"), block_tokens=5000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "files/blocks").glob("*.parquet"))
    first = [i for f in files for i in pq.ParquetFile(f).read(["first_id"])["first_id"].to_pylist()]
    assert len(files) > 1 and len(first) > 4 and first == sorted(first)
