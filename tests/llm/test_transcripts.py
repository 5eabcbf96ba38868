import itertools
import random

import numpy as np

from chargegrid.llm import transcripts as tr


def chat(rng):
    """A made-up chat: (text, states), with several marker styles and some turns unmarked."""
    user, assistant = rng.choice([("User:", "Assistant:"), ("<human>", "<bot>"), ("Q:", "A:"), ("Ana:", "Max:")])
    lines, states = [], []
    for turn in range(rng.randrange(2, 9)):
        role = 1 + turn % 2
        size = 1 if role == 1 else rng.randrange(1, 4)
        for i in range(size):
            words = " ".join("word" for _ in range(rng.randrange(2, 8) if role == 1 else rng.randrange(8, 40)))
            marker = (user, assistant)[role - 1] + " " if i == 0 and rng.random() < 0.85 else ""
            lines.append(marker + words + ("?" if role == 1 and rng.random() < 0.7 else "."))
            states.append(2 * role + (i > 0))
    return "\n".join(lines), states


def test_roles_of_unseen_chats():
    rng = random.Random(6)
    model = tr.fit_roles([chat(rng) for _ in range(400)])
    held = [chat(rng) for _ in range(400)]
    found = tr.likeliest_states([t for t, _ in held], model)
    right = [a // 2 == b // 2 for got, (_, states) in zip(found, held) for a, b in zip(got.tolist(), states)]
    assert np.mean(right) > 0.95


def test_viterbi_equals_trying_every_sequence():
    rng = random.Random(1)
    model = tr.fit_roles([chat(rng) for _ in range(50)])
    texts = ["User: hi?", "hello\nBot: ok\nwell?", "x\ny\nQ: z\nlong " * 1]
    for text, found in zip(texts, tr.likeliest_states(texts, model)):
        signs = [tr._signs(line) for line in text.split("\n")]

        def score(states):
            total = model.first[states[0]] + sum(model.moves[a, b] for a, b in zip(states, states[1:]))
            return total + sum(t[s[i], q] for s, q in zip(signs, states) for i, t in enumerate(model.signs))

        best = max(itertools.product(range(tr.STATES), repeat=len(signs)), key=score)
        assert np.isclose(score(found.tolist()), score(best))


def test_rendering_and_odd_rows(spark):
    rng = random.Random(2)
    schema = "conv_id long, part long, text string, states array<int>, roles string"
    known = spark.createDataFrame([(i, 0, *chat(rng), "") for i in range(200)], schema)
    model = tr.train_roles(known, most_rows=100)
    rows = [(1, 0, "User: hi?\nBot: hello there\nand welcome to everyone who came here today to read with all of us now.", None, ""), (None, None, None, None, ""), (2, 0, "", None, ""), (3, 0, "a\n" * 30000, None, "")]
    got = {r.conv_id: r for r in tr.parse_transcripts(spark.createDataFrame(rows, schema), model).collect()}
    assert got[1].rendered == "<|user|>\nhi?\n<|end|>\n<|assistant|>\nhello there\nand welcome to everyone who came here today to read with all of us now.\n<|end|>\n"
    assert got[None].roles == got[2].roles == [] and got[3].roles
    assert tr.parse_transcripts(known.limit(0), model).count() == 0


def test_text_that_looks_like_a_speaker_stays():
    # Made-up turns; Ana speaks twice, so her name is a marker, and the other words before colons are text.
    text = "Ana: is it up?\nhttps://x.example is down\nAna: sure?\nWarning: disk full\nBot: ok"
    roles, rendered = tr.render(text, np.array([2, 4, 2, 4, 4]))
    assert roles == ["user", "assistant", "user", "assistant", "assistant"]
    turns = rendered.split("<|end|>\n")
    assert [t.split("\n")[1] for t in turns[:-1]] == ["is it up?", "https://x.example is down", "sure?", "Warning: disk full", "ok"]


def test_long_chats_get_the_roles_of_one_piece(spark):
    # A made-up chat of 600 turns: a third have no marker, one speaker has an unknown name, some turns have two lines.
    rng, turns = random.Random(4), []
    for i in range(600):
        role = 1 + i % 2
        marker = "" if rng.random() < 0.3 else ("Q: " if role == 1 else "Zoe: ")
        text = marker + ("and how is it done?" if role == 1 else "it is done like this, step by step")
        turns.append((7, i, text + "\nmore" * (i % 5 == 0), [2 * role] + [2 * role + 1] * (i % 5 == 0)))
    turns += [(8, None, None, [None]), (9, 300, "Q: and how is it so late?", [2])]
    df = spark.createDataFrame(turns, "conv_id long, turn int, text string, states array<int>")
    whole, parts = tr.transcript_parts(df, part_turns=1000), tr.transcript_parts(df, part_turns=64, context_turns=16)
    model = tr.train_roles(whole)
    in_one = {r.conv_id: r for r in tr.parse_transcripts(whole, model).collect()}
    pieces = sorted(tr.parse_transcripts(parts, model).where("conv_id = 7").collect(), key=lambda r: r.part)
    assert len(pieces) == 10
    assert sum((p.roles for p in pieces), []) == in_one[7].roles == ["user", "assistant"] * 300
    assert "".join(p.rendered for p in pieces) == in_one[7].rendered
    assert in_one[8].roles == [] and in_one[9].roles == ["user"]
