import os
from collections import Counter

import numpy as np
import pytest

from chargegrid.llm import segmentations as sg

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], sg.MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return sg.load_vocabulary(MODEL)


def every_segmentation(text, vocabulary):
    """All ways to cut a short text into pieces, with their normalised probabilities."""
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if i >= vocabulary.first_piece}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                i = ids[rest[:n]]
                for tail, weight in cuts(rest[n:]):
                    yield (i, *tail), weight * vocabulary.weights[i - vocabulary.first_piece]

    found = dict(cuts(" " + text))
    total = sum(found.values())
    return {k: v / total for k, v in found.items()}


def test_texts_come_back_exactly(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = ["", " ", "Hello  world\n x", "a\tb  ", "\n\n", "▁x é \U0001f600 ओ", "x" * 3000, "ab " * 500, "\x01\r\n"]
    for text, found in zip(texts, sg.segment(texts, list(range(len(texts))), vocabulary, 3)):
        assert len({tuple(ids) for ids, _, _ in found}) == len(found) >= 1
        for ids, log_prob, inclusion in found:
            assert sg.decode(vocabulary, ids.tolist()) == text
            assert "▁" in text or not text or library.decode(ids.tolist()) == text
            assert log_prob <= 1e-9 and 0 <= inclusion <= 1


def test_samples_follow_the_lattice_and_inclusion_scores_are_unbiased(vocabulary):
    text, runs, k = "then it", 6000, 3
    expected = every_segmentation(text, vocabulary)
    drawn = sg.segment([text] * runs, list(range(runs)), vocabulary, k)
    first = Counter(tuple(own[0][0].tolist()) for own in drawn)
    second = Counter(tuple(own[1][0].tolist()) for own in drawn)
    for cut, chance in expected.items():
        assert abs(first[cut] / runs - chance) < 0.03
        after = sum(p * chance / (1 - p) for other, p in expected.items() if other != cut)
        assert abs(second[cut] / runs - after) < 0.03
    for own in drawn[:50]:
        for ids, log_prob, _ in own:
            assert np.isclose(np.exp(log_prob), expected[tuple(ids.tolist())])
    total = np.mean([sum(np.exp(lp) * len(ids) / q for ids, lp, q in own) for own in drawn])
    assert abs(total - sum(len(c) * p for c, p in expected.items())) < 0.15


def test_rows_are_seeded_by_key_alone(spark, vocabulary):
    rows = [(i, "the same text in every row", "x") for i in range(90)] + [(3, None, "x"), (None, "", "x"), (5, "the same text in every row", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    one, two = (
        Counter((r.doc_id, r["sample"], tuple(r.ids)) for r in sg.sampled_segmentations(docs.repartition(n), MODEL).collect()) for n in (1, 5)
    )
    assert one == two and len({ids for _, _, ids in one}) > 10
    assert sg.sampled_segmentations(docs.limit(0), MODEL).count() == 0
