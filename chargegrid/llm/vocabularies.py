"""Two public kinds of tokenizer, applied to each distinct stretch of text once.

Neither kind joins a space or line break to a visible character before it.  So a text
falls into stretches, mostly a space and a word, whose tokens do not depend on what
stands around them.  Stretches are told apart by hashes computed for whole batches, and
only those not met before are encoded.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chargegrid.llm.words import part_hashes, text_bytes

MOST_TOKENS = 4_000_000
LONG_STRETCH = 256
BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
ID = np.dtype("<u4")
# Visible ASCII characters; bytes that begin white space beyond ASCII, and its first two bytes where it has three.
_VISIBLE = np.array([b > 32 and b != 127 for b in range(256)])
_MAYBE_SPACE = (0xC2,), (0xE19A, 0xE280, 0xE281, 0xE380)


def stretch_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where stretches start: at each text, and at a space or line break after a visible character.

    Characters that share their first bytes with white space count as such, which makes a stretch longer.
    """
    cut = np.zeros(len(data), bool)
    cut[1:] = ((data[1:] == 32) | (data[1:] == 10)) & _VISIBLE[data[:-1]]
    far = np.flatnonzero(cut)
    far = far[data[far - 1] >= 0x80]
    pair = data[far - 3].astype(int) << 8 | data[far - 2]
    cut[far[np.isin(data[far - 2], _MAYBE_SPACE[0]) | np.isin(pair, _MAYBE_SPACE[1])]] = False
    cut[texts[:-1][texts[:-1] < texts[1:]]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts under one or more models; a bounded number of tokens is remembered between calls."""

    def __init__(self, *models: ByteBpe | PieceBpe):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # For each model: all remembered ids, where each stretch's own start, how many they are, whether they give it back.
        self.banks = [(np.zeros(0, ID), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in self.models]

    def encode(self, texts: pa.Array | list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each model: the ids of all texts, how many each text has, and whether they give it back exactly."""
        data, at = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        if max(len(ids) for ids, *_ in self.banks) > MOST_TOKENS:
            self._forget()
        starts = stretch_starts(data, at)
        ends = np.append(starts[1:], len(data))
        hashes = part_hashes(data, starts)
        for i in np.flatnonzero(ends - starts > LONG_STRETCH):
            hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest())
        names, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(names, data, starts[first], ends[first])
        entry = self.entry[np.searchsorted(self.known, names)][which]
        own = np.searchsorted(starts, at)
        out = []
        for ids, place, size, exact in self.banks:
            sizes = size[entry]
            total = np.append(0, np.cumsum(sizes))
            found = ids[np.repeat(place[entry] - total[:-1], sizes) + np.arange(total[-1])]
            lost = np.append(0, np.cumsum(~exact[entry]))[own]
            out.append((found, np.diff(total[own]), np.diff(lost) == 0))
        return out

    def _learn(self, names: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the stretches whose names are not known."""
        at = np.searchsorted(self.known, names)
        new = np.flatnonzero(np.append(self.known, 0)[at] != names) if len(self.known) else np.arange(len(names))
        if not len(new):
            return
        whole = data.tobytes()
        stretches = [whole[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        count = len(self.known)
        for i, (model, (ids, *tables)) in enumerate(zip(self.models, self.banks)):
            more, place, size = model.encode(stretches)
            more_tables = place + len(ids), size, model.gives_back(stretches, more, place, size)
            self.banks[i] = (np.concatenate([ids, more]), *[np.concatenate(t) for t in zip(tables, more_tables)])
        self.known = np.insert(self.known, at[new], names[new])
        self.entry = np.insert(self.entry, at[new], np.arange(count, count + len(new)))


class _Entries:
    """What both kinds of model share: the bytes of their ids."""

    entries: list[bytes]

    @functools.cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(e) for e in self.entries], np.int64)

    def gives_back(self, stretches: list[str], ids: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether each stretch equals the bytes of its ids."""
        order = np.repeat(place - np.cumsum(size) + size, size) + np.arange(size.sum())
        found = [self.entries[i] for i in ids[order].tolist()]
        if b"".join(found) == "".join(stretches).encode():
            return np.ones(len(stretches), bool)
        ends = np.cumsum(size).tolist()
        return np.array([b"".join(found[a:b]) == s.encode() for s, a, b in zip(stretches, [0, *ends], ends)])


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible Latin-1 characters stand for themselves."""
    shown = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _first_cut(text: str, at: int, joined: Callable[[str, str], bool]) -> int:
    """The first place from ``at`` on where no token can span a text, or its end."""
    for i in range(at, len(text)):
        before, after = text[i - 1], text[i]
        if not before.isspace() and (after in " \n" or not after.isspace() and not joined(before, after)):
            return i
    return len(text)


class ByteBpe(_Entries):
    """Byte-level pairs merged by rank.  Special tokens in a text are plain text unless ``special``."""

    def __init__(self, folder: str, special: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(os.path.join(folder, BYTE_BPE))
        self.model.encode_special_tokens = not special

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all stretches, and where each one's own start and how many they are.

        Stretches that start at a possible cut and end visibly are encoded as one text, which saves
        a call for each; the sizes of the tokens tell which belong to which.
        """
        joins = np.array([s[0] in " \n" and not s[-1].isspace() for s in stretches])
        together = [s for s, j in zip(stretches, joins) if j]
        alone = [s for s, j in zip(stretches, joins) if not j]
        ids = [np.array(e.ids, ID) for e in self.model.encode_batch_fast(["".join(together), *alone], add_special_tokens=False)]
        ends = np.searchsorted(np.cumsum(self.sizes[ids[0]]), np.cumsum([len(s.encode()) for s in together])) + 1
        size = np.zeros(len(stretches), np.int64)
        size[joins], size[~joins] = np.diff(ends, prepend=0), [len(i) for i in ids[1:]]
        place = np.zeros(len(stretches), np.int64)
        place[joins] = ends - size[joins]
        place[~joins] = len(ids[0]) + np.cumsum(size[~joins]) - size[~joins]
        return np.concatenate(ids), place, size

    @functools.cached_property
    def entries(self) -> list[bytes]:
        """The bytes of every id."""
        letters = _byte_of_letter()
        ids = range(self.model.get_vocab_size())
        names = [self.model.id_to_token(i) for i in ids]
        return [bytes(letters[c] for c in name) if set(name) <= letters.keys() else name.encode() for name in names]

    @functools.cached_property
    def _neighbours(self) -> set[bytes]:
        return {e[i : i + 2] for e in self.entries for i in range(len(e) - 1)}

    def cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where the text can be encoded in two parts.

        Whether an apostrophe begins an ending like 's depends on what is before it, so it never starts a part.
        """
        return _first_cut(text, at, lambda x, y: y == "'" or x.encode()[-1:] + y.encode()[:1] in self._neighbours)


class PieceBpe(_Entries):
    """Character pieces merged by rank, with single bytes for other characters."""

    def __init__(self, folder: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_BPE))

    def encode(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all stretches as they are inside a text, and where each one's own start and how many they are.

        The library puts a space before what it encodes.  No piece holds a line break, so one put in
        front keeps that space apart, and both tokens are passed over.
        """
        found = self.model.encode(["\n" + s for s in stretches], num_threads=1)
        size = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(itertools.chain.from_iterable(found), ID), np.cumsum(size) - size + 2, size - 2

    @functools.cached_property
    def entries(self) -> list[bytes]:
        """The bytes of every id; control tokens have none."""
        m = self.model
        ids = range(m.get_piece_size())
        pieces = [m.id_to_piece(i) for i in ids]
        return [
            b"" if m.is_control(i) or m.is_unknown(i) else bytes([int(p[3:5], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(ids, pieces)
        ]

    @functools.cached_property
    def _neighbours(self) -> set[str]:
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        return {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}

    def cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where the text can be encoded in two parts."""
        return _first_cut(text, at, lambda x, y: x + y in self._neighbours)


@functools.cache
def byte_bpe(folder: str, special: bool = False) -> ByteBpe:
    """The byte-level model of a folder, loaded once per process."""
    return ByteBpe(folder, special)


@functools.cache
def piece_bpe(folder: str) -> PieceBpe:
    """The piece model of a folder, loaded once per process."""
    return PieceBpe(folder)
