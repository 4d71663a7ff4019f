"""Cut texts as byte-level BPE tokenizers do before merging, for many texts at once.

The pieces are contractions ('s 't 're 've 'm 'll 'd), runs of letters, of numbers and of
other characters, each with one space in front if there is one, and runs of white space.
White space before a word leaves its last character out of the run.
"""

from __future__ import annotations

import json
import re

import numpy as np

from feedguard.llm.codepoints import LETTER, MARK, OTHER, SPACE, Runs, joined, kinds

SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


def cuts_like(settings: dict) -> bool:
    """Whether a tokenizer file asks for exactly this way of cutting."""
    cut = settings.get("pre_tokenizer") or {}
    return (settings["model"]["type"] == "BPE" and not settings.get("normalizer") and cut.get("type") == "ByteLevel"
            and cut.get("use_regex", True) and not cut.get("add_prefix_space")
            and all(a["special"] and not (a["lstrip"] or a["rstrip"] or a["single_word"]) for a in settings["added_tokens"]))


def specials(settings: dict) -> dict[str, int]:
    return {a["content"]: a["id"] for a in settings["added_tokens"]}


def starts_of(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each code point; texts start at ``ends[:-1]``."""
    kind = kinds()[points]
    kind = np.where(kind == MARK, OTHER, kind)
    n = len(points)
    opens = np.zeros(n + 1, bool)
    opens[ends] = True
    first = opens[:n].copy()
    first[1:] |= kind[1:] != kind[:-1]

    # White space before a word: its last character starts a piece, and a plain space joins the word.
    word = np.flatnonzero(first & (kind != SPACE) & ~opens[:n])
    word = word[kind[word - 1] == SPACE]
    first[word - 1] = True
    first[word[points[word - 1] == ord(" ")]] = False

    # An apostrophe that starts a piece takes a contraction's letters; the rest of the word starts anew.
    mark = np.flatnonzero(first & (points == ord("'")))
    after = np.concatenate([points, np.zeros(2, np.uint32)])
    closed = np.concatenate([opens, [True]])
    for suffix in SUFFIXES:
        size = len(suffix)
        hit = mark[~closed[np.minimum(mark + 1, n)]]
        if size == 2:
            hit = hit[~closed[np.minimum(hit + 2, n)]]
        for k, letter in enumerate(suffix):
            hit = hit[after[np.minimum(hit + 1 + k, n)] == ord(letter)]
        first[hit + 1] = False
        rest = hit + 1 + size
        rest = rest[rest < n]
        inner = rest[~opens[rest] & (kind[rest] == LETTER)]
        first[inner] = True
    return first


class Pieces(Runs):
    """The pieces of some texts; ``counts`` is the number of pieces of each text. Special
    strings are pieces of their own."""

    def __init__(self, texts: list[str | None], special: dict[str, int]):
        pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        parts, owner = [], []
        for i, t in enumerate(texts):
            for part in (pattern.split(t) if pattern and t and any(s in t for s in special) else [t or ""]):
                parts.append(part)
                owner.append(i)
        whole, points, ends = joined(parts)
        first = starts_of(points, ends)
        for i, part in enumerate(parts):
            if part in special:
                first[ends[i] + 1:ends[i + 1]] = False
        starts = np.flatnonzero(first)
        super().__init__(whole, points, starts, np.append(starts[1:], len(points))[:len(starts)])
        by_part = np.diff(np.searchsorted(starts, ends))
        self.counts = np.bincount(np.array(owner, np.int64), by_part, len(texts)).astype(np.int64)


def read_settings(content: bytes) -> dict:
    return json.loads(content)
