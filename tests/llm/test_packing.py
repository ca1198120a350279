import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from changelake.llm import tokens
from changelake.llm.packing import pack_documents, sequences
from changelake.llm.queries import packing
from changelake.llm.tokens import WordEncoder, tokenizer_file

ODD = ["", " ", "  ", "a  b", "a\n b \n", "x \t  y\n\n\nz", " lead", "tail ", "1 000 <|endoftext|> it's", "é  é ﬁ \x1c a",
       "don't  can't 's", "日本 語 text", "word " * 3000, "a\r\n\r\n  b", "!\x1c !", "İstanbul ΣΑΣ",
       "go on,\nthen. on, e\u0301a. x² x²! naïve-é a'll. a's! a\u0301, ok", "Øre, ß. Ω. 日本. жук, a.. b... c_d 1a. a1.",
       "Bu TÜRKİYE CUMHURİYETİ. kİ, İİ! aİ-b İ?"]


def reference(name):
    t = Tokenizer.from_file(tokenizer_file(name))
    t.encode_special_tokens = True
    return lambda text: t.encode(text, add_special_tokens=False).ids


def test_cached_words_encode_like_whole_texts(spark, odd_root):
    texts = ODD + [r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").limit(200).collect()]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = reference(name)
        for text, ids in zip(texts, WordEncoder(tokenizer_file(name)).encode(texts)):
            assert np.frombuffer(ids, np.uint16).tolist() == whole(text), repr(text[:80])


def test_random_words_encode_like_the_library():
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("aeİIiıßǅést.,!-'", k=rng.randint(1, 7))) for _ in range(8)) for _ in range(3000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole, encoder = reference(name), WordEncoder(tokenizer_file(name))
        for k in range(0, len(texts), 500):
            for text, ids in zip(texts[k:k + 500], encoder.encode(texts[k:k + 500])):
                assert np.frombuffer(ids, np.uint16).tolist() == whole(text), text


def test_texts_are_cut_only_where_pieces_encode_alike():
    rng = random.Random(4)
    # made-up words between all kinds of white space and punctuation
    texts = ["".join(rng.choices(["a", "Bé", "ȼ", "жук", "語", "1", "'s", ".", "”", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u1680", "\u180e",
                                  "\u2003", "\u2028", "\u202f", "\u205f", "\u3000", "\u0301", "ª", "×", "😀"], k=rng.randint(0, 12))) for _ in range(4000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        whole = reference(name)
        for text, ids in zip(texts, WordEncoder(tokenizer_file(name)).encode(texts), strict=True):
            assert np.frombuffer(ids, np.uint16).tolist() == whole(text), repr(text)


def test_punctuation_and_repeats_add_no_words():
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    encoder.encode(["so one, two. one! two; (one two"])
    assert encoder.words.keys() == {"so", " one", " two", ",", ".", "!", ";", " (one"}


def test_words_of_a_full_cache_stay_known(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    whole, encoder = reference("byte_bpe_50k.json"), WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    for text in ["x one two three four", "x five one", "x two six seven eight", "x one nine ten"] * 2:
        assert np.frombuffer(encoder.encode([text])[0], np.uint16).tolist() == whole(text)
        assert len(encoder.words) + len(encoder.older) <= 2 * (3 + 4)


def check(spark, root):
    whole = reference("word_bpe_49k.json")
    want = {r.doc_id: [*whole(r.text or ""), 1] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packing(spark, root).collect():
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for i, ids in want.items():
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for s, spans in filled.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 2048 or s == max(filled)


def test_pieces_cover_every_document(spark, odd_root, make_docs):
    check(spark, odd_root)
    check(spark, make_docs([*ODD, None]))


def test_sequences(spark, make_docs):
    docs = spark.read.parquet(make_docs(ODD) + "/documents.parquet")
    rows = sorted(sequences(pack_documents(docs, length=64), 64).collect())
    assert all(len(r.ids) == 256 for r in rows) and all(r.n_tokens == 64 for r in rows[:-1])
    assert pack_documents(docs.limit(0)).count() == 0
