"""Byte-level BPE encoding that proposes tokens and checks them, and its decoding.

Encoding a word by its merges one after another is slow. Here every distinct word is first
cut greedily into the longest tokens. These are its true encoding exactly if each two
adjacent tokens are: merging, in order of priority, must not join any part of the left one
with a part of the right one before both are complete. That is tested for all adjacent
pairs at once, and only words with a failing pair go through their merges.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from feedguard.llm.codepoints import Remembered
from feedguard.llm.common import text_slices
from feedguard.llm.pieces import Pieces, cuts_like, read_settings, specials
from feedguard.session import ship_package

# Parts words from each other where tokens are proposed; no byte is written like this.
GAP = "Ā"


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable Latin-1 characters
    for themselves, the other bytes in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """A byte-level BPE vocabulary, read from a tokenizer file's content."""

    def __init__(self, content: bytes):
        settings = read_settings(content)
        if not cuts_like(settings) or settings["model"].get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.special = specials(settings)
        letters = byte_letters()
        raw = {word: bytes(letters[c] for c in word) for word in settings["model"]["vocab"] if word not in self.special}
        vocab = {raw[word]: i for word, i in settings["model"]["vocab"].items() if word in raw}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for word, i in [*vocab.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.bytes_of[i] = word
        merges = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
        pairs = np.array([(vocab[raw[a]], vocab[raw[b]], vocab[raw[a] + raw[b]]) for a, b in merges], np.int64).reshape(-1, 3)
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.merges = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs.tolist())}
        self.data = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.sizes = np.array([len(b) for b in self.bytes_of], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known = Remembered()
        self.size = size
        # For each token, the merge that makes it: its rank (-1 for bytes) and its two parts.
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        made, first = np.unique(pairs[:, 2], return_index=True)
        self.rank[made], self.left[made], self.right[made] = first, pairs[first, 0], pairs[first, 1]
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.key_rank = np.append(keys[order], -1), np.append(order, len(keys))
        self.sorted_keys = self.keys[:-1]
        # Tokens that the merges never make of their own text aren't proposed.
        ids = np.array(sorted(vocab.values()))
        whole = (self.rank[ids] < 0) & np.array([len(self.bytes_of[i]) == 1 for i in ids.tolist()])
        built = self.rank[ids] >= 0
        whole[built] = self.stay_apart(self.left[ids[built]], self.right[ids[built]], self.rank[ids[built]])
        self.longest = ahocorasick.Automaton()
        for i in ids[whole].tolist():
            self.longest.add_word(self.bytes_of[i].decode("latin-1"), i)
        self.longest.make_automaton()

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins parts of adjacent tokens ``a`` and ``b`` across their border,
        considering merges before rank ``until``. The walk undoes merges from the last to the
        first; between two undone merges the parts at the border face each other, and would
        merge if their own merge came earlier than the one undone last."""
        a, b = a.copy(), b.copy()
        end = np.full(len(a), len(self.key_rank)) if until is None else until.copy()
        good = np.ones(len(a), bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * self.size + y
            at = np.searchsorted(self.sorted_keys, key)
            crossing = np.where(self.keys[at] == key, self.key_rank[at], len(self.key_rank))
            fine = crossing >= end[live]
            good[live[~fine]] = False
            live = live[fine & ((self.rank[x] >= 0) | (self.rank[y] >= 0))]
            x, y = a[live], b[live]
            # Equal merges run from left to right, so of two the right one is undone first;
            # a merge of the same rank at the border then comes before it.
            undo_left = self.rank[x] > self.rank[y]
            end[live] = np.where(undo_left, self.rank[x], self.rank[y] + 1)
            a[live] = np.where(undo_left, self.right[x], x)
            b[live] = np.where(undo_left, y, self.left[y])
        return good

    def merged(self, word: bytes) -> list[int]:
        """Encode one word by its merges, lowest rank first and from left to right."""
        return (self._merge_short if len(word) <= 100 else self._merge_long)([self.single[b] for b in word])

    def _merge_short(self, ids: list[int]) -> list[int]:
        none = (len(self.merges), 0)
        find = self.merges.get
        near = [find(p, none) for p in zip(ids, ids[1:])]
        while near and (least := min(near)) is not none:
            i = near.index(least)
            ids[i:i + 2] = [least[1]]
            del near[i]
            if i:
                near[i - 1] = find((ids[i - 1], ids[i]), none)
            if i < len(near):
                near[i] = find((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of possible merges, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = self.merges[pair][1], -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for p in (before[i], i):
                if p >= 0 and after[p] < len(ids) and (near := (ids[p], ids[after[p]])) in self.merges:
                    heapq.heappush(heap, (self.merges[near][0], p, near))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and each word's number of tokens."""
        raw = [w.encode() for w in words]
        whole = GAP.join(r.decode("latin-1") for r in raw)
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(whole)), np.int64).reshape(-1, 2)
        sizes = np.array([len(r) for r in raw], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        owner = np.searchsorted(starts, found[:, 0], "right") - 1
        ids = found[:, 1]
        counts = np.bincount(owner, minlength=len(words))
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique(ids[:-1][inside] * self.size + ids[1:][inside], return_inverse=True)
        wrong = ~self.stay_apart(pairs // self.size, pairs % self.size)[which]
        failing = np.unique(owner[:-1][inside][wrong])
        failing = np.union1d(failing, [i for i, word in enumerate(words) if word in self.special]).astype(np.int64)
        if not len(failing):
            return ids.astype(np.int32), counts
        new = [[self.special[words[i]]] if words[i] in self.special else self.merged(raw[i]) for i in failing.tolist()]
        flat = np.fromiter(chain.from_iterable(new), np.int64)
        old_starts, fixed = np.cumsum(counts) - counts, counts.copy()
        fixed[failing] = [len(n) for n in new]
        out = np.empty(int(fixed.sum()), np.int32)
        new_starts = np.cumsum(fixed) - fixed
        right = np.ones(len(words), bool)
        right[failing] = False
        keep = right[owner]
        out[(np.arange(len(ids)) + (new_starts - old_starts)[owner])[keep]] = ids[keep]
        out[np.repeat(~right, fixed)] = flat
        return out, fixed

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and each text's number of tokens."""
        pieces = Pieces(texts, self.special)
        if not len(pieces.which):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        starts, sizes = self.known.find(pieces, self.encode_words)
        each = sizes[pieces.which]
        ends = np.cumsum(each)
        places = np.arange(int(ends[-1])) + np.repeat(starts[pieces.which] - ends + each, each)
        of_text = np.concatenate([[0], ends])[np.cumsum(pieces.counts)]
        return self.known.values[places], np.diff(of_text, prepend=0)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of token lists that lie in ``ids`` from each of ``ends`` to the next;
        bytes that form no character become U+FFFD."""
        sizes = self.sizes[ids]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.arange(int(stops[-1])) + np.repeat(self.starts[ids] - stops[:-1], sizes)].tobytes()
        cuts = stops[ends].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> ByteBPE:
    return ByteBPE(content)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text of ``docs`` as an integer array.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library. No
    tokens are added; special strings inside a text become their special tokens. A null
    text counts as empty. A column named like the added one is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    docs = docs.drop(ids)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for part in text_slices(batches, text):
            found, counts = vocabulary.encode(part.column(text).to_pylist())
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, ids])

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields]).add(ids, ArrayType(IntegerType())))


def decode(docs: DataFrame, tokenizer: bytes, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids. Null ids give null, no ids an empty text;
    an id outside the vocabulary stops the job. A column named like the added one is replaced."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)
    docs = docs.drop(text)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for part in text_slices(batches, ids, 1 << 20):
            lists = part.column(ids)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            texts = vocabulary.decode(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
            found = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, text])

    return docs.mapInArrow(decoded, StructType([*docs.schema.fields]).add(text, StringType()))


def joined_ids(ids: str = "token_ids") -> Column:
    """Token ids as decimal numbers joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>"), ",")
