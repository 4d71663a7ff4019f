"""Texts as arrays of code points, for cutting many texts into pieces at once."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import regex
from tokenizers.pre_tokenizers import ByteLevel

from feedguard.llm.common import mix, run_hashes

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)


@cache
def kinds() -> np.ndarray:
    """The kind of every code point. White space is Unicode's White_Space property.

    Python and the tokenizers library may know different versions of Unicode. Letters and
    numbers that Python doesn't know yet are as the library has them.
    """
    of = {"L": LETTER, "N": NUMBER, "Z": SPACE, "M": MARK}
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    # A plane's sixteenth at a time, as lists of all code points take 100 MB.
    for start in range(0, len(table), 1 << 12):
        names = [unicodedata.category(chr(c)) for c in range(start, min(start + (1 << 12), len(table)))]
        table[start:start + len(names)] = [of.get(name[0], OTHER) for name in names]
        unknown = "".join(chr(start + k) if name == "Cn" else "\0" for k, name in enumerate(names))
        for run in regex.finditer(r"[\p{L}\p{N}]", unknown):
            c = run.group()
            table[ord(c)] = LETTER if len(cut(f"a{c}a")) == 1 else NUMBER if len(cut(f"1{c}1")) == 1 else OTHER
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


def joined(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one string, its code points, and where each text starts, with the end."""
    whole = "".join(texts)
    ends = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=ends[1:])
    return whole, np.frombuffer(whole.encode("utf-32-le"), np.uint32), ends


class Runs:
    """The distinct strings among runs of a text: ``hashes`` has one of each, ``which`` the
    place in ``hashes`` of every run. The runs do not overlap."""

    def __init__(self, whole: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        lengths = ends - starts
        heads = np.cumsum(lengths) - lengths
        if len(starts) and heads[-1] + lengths[-1] != len(points):
            points = points[np.arange(int(lengths.sum())) + np.repeat(starts - heads, lengths)]
        hashes = run_hashes(mix(points.astype(np.uint64) + np.uint64(1)), heads)
        self.hashes, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self.whole, self.starts, self.ends = whole, starts[first], ends[first]

    def strings(self, some: np.ndarray) -> list[str]:
        return [self.whole[a:b] for a, b in zip(self.starts[some].tolist(), self.ends[some].tolist())]


class Remembered:
    """What was worked out for distinct strings before, in plain arrays: a task meets most
    words again and again. Each string has one or more rows of ``values``. Beyond ``most``
    strings all are forgotten and worked out anew when they come."""

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.hashes = np.empty(0, np.uint64)

    def find(self, runs: Runs, work: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Where the values of each distinct string start, and their number. ``work`` gives
        the values of new strings in a row and the number of each string's values."""
        if len(self.hashes) > self.most:
            self.hashes = self.hashes[:0]
        at = np.searchsorted(self.hashes, runs.hashes)
        old = at < len(self.hashes)
        old[old] = self.hashes[at[old]] == runs.hashes[old]
        if not old.all():
            new = np.flatnonzero(~old)
            values, sizes = work(runs.strings(new))
            starts = np.cumsum(sizes) - sizes
            if len(self.hashes):
                starts += len(self.values)
                values = np.concatenate([self.values, values])
                starts, sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
            hashes = np.concatenate([self.hashes, runs.hashes[new]])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.starts, self.sizes, self.values = hashes[order], starts[order], sizes[order], values
            at = np.searchsorted(self.hashes, runs.hashes)
        return self.starts[at], self.sizes[at]
