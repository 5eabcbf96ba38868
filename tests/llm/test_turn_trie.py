import hashlib
import random
import re
from collections import defaultdict

from chargegrid.llm import turn_trie as tt

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(rows, more=()):
    """The tree built turn by turn."""
    convs = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    for c, own in convs.items():
        path = tuple(t[2:] for t in sorted(own))
        for d in range(len(path) + 1):
            members[path[:d]].add(c)
    ended = defaultdict(list)
    for c, own in convs.items():
        ended[tuple(t[2:] for t in sorted(own))].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves, saved = int(not children[path]), (len(members[path]) - 1) * words
        for child in children[path]:
            more_leaves, more_saved = below(child)
            leaves, saved = leaves + more_leaves, saved + more_saved
        return leaves, saved

    return [
        (
            min(own),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(own),
            len(children[path]),
            *below(path),
            hashlib.sha256(",".join(map(str, sorted(ended[path]))).encode()).hexdigest(),
        )
        for path, own in list(members.items())
    ]


def check(spark, rows, more=()):
    extra = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", depth int, a int").repartition(3)
    assert sorted(map(tuple, tt.prefix_trie(turns, extra).collect()), key=str) == sorted(plain(rows, more), key=str)


def test_nodes_equal_a_tree_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(tt, "SLICE", 3)
    rng = random.Random(9)
    # Made-up turns of few words, so that many beginnings agree; some conversations fill several rows of columns.
    rows = []
    for c in range(60):
        rows += [(c, i, rng.choice(["user", None]), rng.choice(["yes", "yes please\tnow", None])) for i in range(rng.choice([1, 2, 3, 5]))]
    opening = [("user", f"turn {i}") for i in range(26)]
    for c, n in ((100, 26), (99, 26), (101, 17), (102, 8), (103, 9)):
        rows += [(c, i, *opening[i]) for i in range(n)]
    rows += [(None, 0, "user", "lost"), (5, None, "user", "first"), (6, 0, "user", "yes"), (6, 0, "user", "yes")]
    check(spark, rows, more=(3, 500, 501, -4))


def test_small_tables(spark):
    check(spark, [])
    check(spark, [(1, 0, None, None)])
    check(spark, [], more=(7,))
