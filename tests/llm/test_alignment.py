import functools
import hashlib
import os
import random
from collections import Counter

import numpy as np

from chargegrid.llm import alignment as al
from chargegrid.llm.vocabularies import PIECE_BPE, byte_bpe, piece_bpe

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Made-up texts with unusual spaces, marks and scripts; the last but one holds the piece model's sign for a space.
ODD = ["", " ", "a", "  two  spaces ", "x\r\ny  z", "中文字没有空格也可以" * 9, "<|endoftext|></s>", "don't 😀 1234567", "a▁b", "\n"]


@functools.cache
def piece_model():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, PIECE_BPE))


def plain_groups(text):
    """Both tokenizers over the whole text, walked token by token."""
    ids = [byte_bpe(TOKENIZERS).model.encode(" " + text, add_special_tokens=False).ids, piece_model().encode(text)] if text else [[], []]
    found = [[m.entries[i] for i in own] for m, own in zip((byte_bpe(TOKENIZERS), piece_bpe(TOKENIZERS)), ids)]
    if not text or any(b"".join(x) != (" " + text).encode() for x in found):
        return []
    ends = [np.cumsum([len(x) for x in own]).tolist() for own in found]
    common = sorted(set(ends[0]) & set(ends[1]))
    return [
        tuple([i for i, e in zip(own, at) if low < e <= high] for own, at in zip(ids, ends)) for low, high in zip([0, *common], common)
    ]


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def noise(rng, n):
    return "".join(rng.choice(["a", "the ", " ", "  ", "\n", "ing", "\r", "'s", ".", ");", "é", "中", "文", "77", "qx", "Z"]) for _ in range(n))


def test_fragments_join_in_any_order():
    rng = random.Random(11)
    aligner = al.Aligner(TOKENIZERS)
    for text in [*ODD, *[noise(rng, 120) for _ in range(60)]]:
        text = text and " " + text
        parts = [aligner.fragment(*p) for p in aligner.pieces(text, 9)]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert al._finished(parts[0])["groups"] == written(plain_groups(text[1:]))


def test_pieces_leave_groups_open():
    aligner = al.Aligner(TOKENIZERS)
    fragments = [aligner.fragment(*p) for p in aligner.pieces(" " + noise(random.Random(1), 400), 9)]
    assert any(len(f.tail) for f in fragments) and any(len(f.head) for f in fragments)


def test_links_are_counted_over_the_table(spark):
    rng = random.Random(4)
    rows = list(enumerate([*ODD, *[noise(rng, rng.randrange(200)) for _ in range(60)]])) + [(None, "no id here"), (7, None), (3, "a"), (3, "a")]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, row int, groups string").repartition(3)
    got = al.align_tokens(docs, TOKENIZERS, keep_groups=True, piece_chars=40).collect()
    plain = [(d, plain_groups(t)) for d, t in rows]
    links = Counter((a[-1], b[-1]) for _, groups in plain for a, b in groups)
    most = {b: max(n for (_, y), n in links.items() if y == b) for _, b in links}
    expected = []
    for doc, groups in plain:
        own = [(a[-1], b[-1]) for a, b in groups]
        text = written(groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        best = sum(links[p] == most[p[1]] for p in own)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        expected.append((doc, *sizes, len(groups), len(own), best, sum(links[p] for p in own), digest, text))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    assert sorted(([r[c] for c in columns] for r in got), key=str) == sorted(map(list, expected), key=str)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert al.align_tokens(docs, TOKENIZERS).count() == 0
    assert [tuple(r) for r in al.align_tokens(spark.createDataFrame([(1, None)], docs.schema), TOKENIZERS).collect()] == [(1, 0, 0, 0, 0, "", 0, 0)]
