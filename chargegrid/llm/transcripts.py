"""Chat transcripts to canonical turns: roles recovered by a hidden Markov model.

A transcript is plain text in which speakers are marked in many ways, or not at all.
Each line is seen as a few signs: the kind of marker it opens with, a question mark at
its end, its length.  Hidden behind it is the role that speaks and whether a turn begins
or goes on.  Viterbi's algorithm finds the likeliest roles of all lines together, so an
unmarked turn or an unknown name is settled by what stands around it.  Then the turns are
written in one form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargegrid.session import ship_package

ROLES = ["system", "user", "assistant"]
# Speaker names by the role that they usually stand for.
MARKERS = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "q", "question", "customer", "me"],
    "assistant": ["assistant", "ai", "bot", "a", "answer", "agent", "model"],
}
_KIND = {name: i for i, role in enumerate(ROLES, 1) for name in MARKERS[role]}
_MARKER = re.compile(r"^\s*(?:[#*<\[]{0,3}\s*([A-Za-z][\w-]{0,19})\s*[>\]*]{0,3}\s*:(?!//)|[<\[]([A-Za-z][\w-]{0,19})[>\]])\s*")
OTHER_NAME, KINDS, LENGTHS = 4, 5, 5
STATES = 2 * len(ROLES)
PARSED = "conv_id long, part long, roles array<string>, rendered string"


@dataclass
class RoleModel:
    """Log-probabilities of the first state, of moving between states, and of each sign in a state.

    State ``2 * role`` begins a turn of that role, ``2 * role + 1`` goes on with it.
    """

    first: np.ndarray
    moves: np.ndarray
    signs: list[np.ndarray]


def split_marker(line: str) -> tuple[int, str]:
    """The kind of speaker marker that a line opens with (0: none), and the rest of the line."""
    found = _MARKER.match(line)
    if not found:
        return 0, line
    return _KIND.get((found[1] or found[2]).lower(), OTHER_NAME), line[found.end() :]


def _signs(line: str) -> tuple[int, int, int]:
    kind, rest = split_marker(line)
    return kind, int(rest.rstrip().endswith("?")), min(LENGTHS - 1, len(rest).bit_length() // 2)


def fit_roles(transcripts: list[tuple[str, list[int | None]]]) -> RoleModel:
    """Count a model from transcripts with their lines' states; each count starts at one half.

    A line whose state is None is not counted, nor are the moves to and from it.
    """
    first, moves = np.full(STATES, 0.5), np.full((STATES, STATES), 0.5)
    signs = [np.full((n, STATES), 0.5) for n in (KINDS, 2, LENGTHS)]
    for text, states in transcripts:
        for i, (line, state) in enumerate(zip(text.split("\n"), states)):
            if state is None:
                continue
            if not i:
                first[state] += 1
            elif states[i - 1] is not None:
                moves[states[i - 1], state] += 1
            for table, sign in zip(signs, _signs(line)):
                table[sign, state] += 1
    # A turn goes on only in the role that began it, and nothing goes on before it began.
    for role in range(len(ROLES)):
        first[2 * role + 1] = 0
        moves[[s for s in range(STATES) if s // 2 != role], 2 * role + 1] = 0
    with np.errstate(divide="ignore"):
        return RoleModel(
            np.log(first / first.sum()), np.log(moves / moves.sum(1, keepdims=True)), [np.log(t / t.sum(0)) for t in signs]
        )


def likeliest_states(texts: list[str], model: RoleModel) -> list[np.ndarray]:
    """Viterbi's states of every line of every text; all texts advance together, line by line."""
    lines = [t.split("\n") for t in texts]
    counts = np.array([len(x) for x in lines])
    starts = np.cumsum(counts) - counts
    signs = np.array([_signs(x) for own in lines for x in own]).reshape(-1, 3)
    seen = sum(table[signs[:, i]] for i, table in enumerate(model.signs))
    order = np.argsort(-counts, kind="stable")
    score = model.first + seen[starts[order]]
    came = np.zeros((len(seen), STATES), np.int8)
    for i in range(1, counts.max(initial=0)):
        active = int(np.searchsorted(-counts[order], -i, "left"))
        options = score[:active, :, None] + model.moves
        at = starts[order[:active]] + i
        came[at] = options.argmax(1)
        score[:active] = options.max(1) + seen[at]
    states = np.zeros(len(seen), np.int8)
    state = np.zeros(len(texts), np.int8)
    state[order] = score.argmax(1)
    for i in range(counts.max(initial=0) - 1, -1, -1):
        own = np.flatnonzero(counts > i)
        at = starts[own] + i
        states[at] = state[own]
        state[own] = came[at, state[own]]
    return [states[a : a + n] for a, n in zip(starts, counts)]


def _speaker(line: str) -> str:
    """The name in front of a line, in lower case, or nothing."""
    found = _MARKER.match(line)
    return (found[1] or found[2]).lower() if found else ""


def render(text: str, states: np.ndarray, own: slice = slice(None)) -> tuple[list[str], str]:
    """The roles of a transcript's turns, and the turns in canonical form without speaker markers.

    An unknown name is a speaker only if several turns start with it; ``Warning: disk full`` stays as it is.
    Only the lines of ``own`` are written; if they begin within a turn, its role opens them again.
    """
    lines = list(zip(text.split("\n"), states.tolist()))
    starts = Counter(_speaker(line) for line, state in lines if state % 2 == 0)
    turns: list[tuple[str, list[str]]] = []
    for line, state in lines[own]:
        if state % 2 == 0:
            name = _speaker(line)
            turns.append((ROLES[state // 2], [split_marker(line)[1] if name in _KIND or starts[name] > 1 else line]))
        elif not turns:
            turns.append((ROLES[state // 2], [line]))
        else:
            turns[-1][1].append(line)
    return [role for role, _ in turns], "".join(f"<|{role}|>\n" + "\n".join(own) + "\n<|end|>\n" for role, own in turns)


def train_roles(labelled: DataFrame, most_rows: int = 2_000) -> RoleModel:
    """Fit a model on transcripts with a ``states`` array, the first ``most_rows`` by a hash of the text.

    The bound limits the driver's work; the model is a few small tables whatever it was fitted on.
    """
    sample = labelled.dropna(subset=["text", "states"]).selectExpr("text", "states", "xxhash64(text) AS h")
    return fit_roles([(r.text, r.states) for r in sample.orderBy("h", "text").limit(most_rows).collect()])


def transcript_parts(turns: DataFrame, part_turns: int = 256, context_turns: int = 32) -> DataFrame:
    """Transcripts from rows of one turn each, long conversations in parts with the turns around them.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``states`` of the text's lines.  ``before`` and ``after``
    hold up to ``context_turns`` turns of the neighbouring parts, or null where there are none.  So no task
    holds a whole conversation, and a part's roles are judged by what stands on both sides of it.  A null
    text is empty, and turns without a number come first.
    """
    number = F.coalesce("turn", F.lit(0)).cast("long")
    part, place = F.floor(number / part_turns), F.pmod(number, F.lit(part_turns))

    def goes_to(part: Column, column: str) -> Column:
        return F.struct(part.alias("part"), F.lit(column).alias("column"))

    uses = F.array_compact(
        F.array(
            goes_to(part, "text"),
            F.when(place >= part_turns - context_turns, goes_to(part + 1, "before")),
            F.when((place < context_turns) & (part != 0), goes_to(part - 1, "after")),
        )
    )
    said = F.struct("turn", F.coalesce("text", F.lit("")).alias("text"), "states").alias("said")
    used = turns.select("conv_id", F.explode(uses).alias("use"), said).select("conv_id", "use.*", "said")
    columns = [F.sort_array(F.collect_list(F.when(F.col("column") == c, F.col("said")))).alias(c) for c in ("before", "text", "after")]
    parts = used.groupBy("conv_id", "part").agg(*columns).where(F.size("text") > 0)
    texts = [F.when(F.size(c) > 0, F.array_join(f"{c}.text", "\n")).alias(c) for c in ("before", "text", "after")]
    return parts.select("conv_id", "part", *texts, F.flatten("text.states").alias("states"))


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``(conv_id, part, roles, rendered)`` for every transcript.

    ``transcripts`` has ``conv_id``, ``part`` (for conversations stored in pieces) and ``text``.  Columns ``before``
    and ``after``, if present, are what stands around the text; they help to find its roles and are not written.
    A null or empty text has no turns.  Rows are parsed one by one, so repeated rows give equal results
    and ids may be null; other columns are not read.
    """
    ship_package(transcripts.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in ("before", "text", "after")]))
            wholes = ["\n".join(t for t in row if t is not None) if row[1] else "" for row in rows]
            found = []
            for (before, text, _), whole, states in zip(rows, wholes, likeliest_states(wholes, model)):
                start = 0 if before is None else before.count("\n") + 1
                found.append(render(whole, states, slice(start, start + text.count("\n") + 1)) if text else ([], ""))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("part"),
                    pa.array([r for r, _ in found], pa.list_(pa.string())),
                    pa.array([t for _, t in found], pa.string()),
                ],
                ["conv_id", "part", "roles", "rendered"],
            )

    around = [F.col(c) if c in transcripts.columns else F.lit(None).cast("string").alias(c) for c in ("before", "after")]
    rows = transcripts.select(F.col("conv_id").cast("long"), F.col("part").cast("long"), "text", *around)
    return rows.mapInArrow(parse, PARSED)
