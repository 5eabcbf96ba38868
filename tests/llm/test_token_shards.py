import functools
import os
import random
import zlib

import numpy as np
import pytest

from chargegrid.llm import token_shards as ts
from chargegrid.llm.vocabularies import BYTE_BPE, PIECE_BPE, Encoder, byte_bpe, piece_bpe

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts with unusual spaces, marks and scripts.
ODD = ["", " ", "a", " a  b\n\nc\t d \r\n", "x\r\ny\u00a0 \u00a0z", "naïve 中文字 😀 don't 12,345", "<|endoftext|> <s> \x00 \x1c q\u3000 r", "\n a", "a\u2581b", "word" * 3000]


@functools.cache
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(TOKENIZERS, BYTE_BPE))


def plain(text):
    return library().encode(text, add_special_tokens=False).ids


def noise(rng, n):
    return "".join(rng.choice(["a", "the", " ", " ", "  ", "\u2009", "\u201d", "\n", "\t", "\r", "'s", ".", ");", "é", "中", "7", "\u00a0", "Z"]) for _ in range(n))


def test_stretches_encode_like_the_whole_text():
    import sentencepiece

    rng = random.Random(5)
    texts = ODD + [noise(rng, 60) for _ in range(400)]
    whole = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, PIECE_BPE))
    encoder = Encoder(byte_bpe(TOKENIZERS, special=True), piece_bpe(TOKENIZERS))
    for _ in range(2):
        (ids, counts, right), _ = encoder.encode(texts)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in texts] and right.all()
        _, (ids, counts, right) = encoder.encode([" " + t for t in texts])
        for text, found, exact in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), right):
            assert found.tolist() == whole.encode(text) or not text
            assert exact == ("\u2581" not in text)


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (7, 2), (70_000, 50_257)])
def test_a_shard_answers_like_a_plain_list(size, top):
    rng = np.random.default_rng(size)
    tokens = (rng.zipf(1.3, size) % top).astype(np.uint32)
    shard = ts.Shard(ts.pack_shard(tokens, [4, None], [size // 2, size - size // 2]))
    assert (shard.tokens() == tokens).all() and shard.doc_ids == [4, None] and shard.lengths.sum() == size
    for i in rng.integers(0, size, 20) if size else []:
        assert shard[int(i)] == tokens[i]
        same = np.flatnonzero(tokens == tokens[i])
        assert shard.count(int(tokens[i])) == len(same)
        assert shard.count(int(tokens[i]), int(i), size) == (same >= i).sum()
        assert shard.find(int(tokens[i]), len(same) // 2) == same[len(same) // 2]
    assert shard.count(60_000) == 0
    with pytest.raises(IndexError):
        shard.find(60_000, 0)


def test_files_give_back_every_document(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    rows = [(i * 7 % 101, noise(rng, rng.randrange(90))) for i in range(101)] + [(200 + i, t) for i, t in enumerate(ODD)]
    rows += [(300, None), (None, "lost id"), (50_000, "same"), (50_000, "same")]
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, part int, id int")
    folder = str(tmp_path / "files")
    shards = ts.write_token_shards(docs.repartition(6), folder, TOKENIZERS)
    got = sorted(map(tuple, ts.read_token_documents(spark, folder, shards).collect()), key=lambda r: r[1])
    at, expected = 0, []
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array([*plain(text or ""), 0], "<u4")
        expected.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == expected
    the = plain("the")[0]
    found = sorted((r.doc_id, r.position) for r in ts.find_token(spark, folder, the).collect() if r.doc_id is not None)
    assert found == sorted((d, i) for d, t in rows if d is not None for i, x in enumerate(plain(t or "")) if x == the)


def test_an_empty_table_has_no_files(spark, tmp_path):
    folder = tmp_path / "none"
    folder.mkdir()
    docs = spark.createDataFrame([], "doc_id long, text string")
    shards = ts.write_token_shards(docs, str(folder), TOKENIZERS)
    assert ts.read_token_documents(spark, str(folder), shards).count() == 0
