"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

A model that reads prefix and suffix first learns to write what belongs between them. Texts
are cut between tokens: runs of ASCII letters, and every other character by itself. All texts
of a batch are handled as one array of bytes. A piece that moves adds its displacement to a
difference array where it begins; the running sum gives every byte its new place, where one
scatter puts it. Restoring reads the pieces' places off the markers and gathers the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from feedguard.llm.common import text_bytes, text_slices
from feedguard.session import ship_package

# Markers in front of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
WIDTH = len(MARKERS[0])
LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])


def draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def places(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """The new place of each of ``size`` bytes when pieces that begin at ``starts`` (ascending,
    the first at 0) go to ``targets``. Empty pieces begin where the next one does."""
    steps = np.ones(size + 1, np.int64)
    steps[0] = 0
    np.add.at(steps, starts, np.diff(targets - starts, prepend=0))
    return np.cumsum(steps, out=steps)[:size]


def token_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where tokens start; texts start at ``ends[:-1]``."""
    letter = LETTER[data]
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[ends[:-1][ends[:-1] < ends[1:]]] = False
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~inner)


def as_texts(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data)).cast(pa.string())


def rearranged(texts: pa.Array, forms: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Number of tokens, characters of prefix and middle, and output of each text. The two
    random numbers choose a cut each."""
    data, ends = text_bytes(texts)
    starts = token_starts(data, ends)
    bounds = np.searchsorted(starts, ends)
    count = np.diff(bounds)
    cuts = np.stack([first % (count + 1), second % (count + 1)]).astype(np.int64)
    starts = np.append(starts, len(data))
    head, tail = ends[:-1], ends[1:]
    low, high = starts[bounds[:-1] + cuts.min(axis=0)], starts[bounds[:-1] + cuts.max(axis=0)]

    moved, swapped = forms != PLAIN, forms == SUFFIX_FIRST
    prefix, middle, suffix = low - head, high - low, tail - high
    out = np.concatenate([[0], np.cumsum(tail - head + 3 * WIDTH * moved)])
    begin = out[:-1] + WIDTH
    prefix_to = np.where(moved, begin + np.where(swapped, suffix + WIDTH, 0), out[:-1])
    suffix_to = np.where(moved, begin + np.where(swapped, 0, prefix + WIDTH), out[:-1] + prefix + middle)
    middle_to = np.where(moved, out[1:] - middle, out[:-1] + prefix)

    result = np.empty(out[-1], np.uint8)
    result[places(np.stack([head, low, high], 1).ravel(), np.stack([prefix_to, middle_to, suffix_to], 1).ravel(), len(data))] = data
    for marker, to in zip(MARKERS, (prefix_to, suffix_to, middle_to)):
        for k, char in enumerate(marker.encode()):
            result[to[moved] - WIDTH + k] = char
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [pa.array(count), *[pa.array(chars[b] - chars[a], mask=~moved) for a, b in ((head, low), (low, high))], as_texts(result, out)]


def restored(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``rearranged`` was given, from outputs and forms alone."""
    data, ends = text_bytes(outputs)
    moved = forms != PLAIN
    closed = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))) if len(data) > 2 else np.empty(0, np.int64)
    owner = np.searchsorted(ends, closed, "right") - 1
    own = moved[owner] & (closed + WIDTH <= ends[owner + 1])
    after = []
    for marker in MARKERS:
        # A text that contains a marker stays plain, so each moved one has every marker once.
        at = ends[:-1].copy()
        hit = own & (data[np.minimum(closed + 1, len(data) - 1)] == ord(marker[1]))
        at[owner[hit]] = closed[hit] + WIDTH
        after.append(at)
    prefix_at, suffix_at, middle_at = after
    swapped = forms == SUFFIX_FIRST
    prefix = np.where(moved, np.where(swapped, middle_at, suffix_at) - WIDTH - prefix_at, np.diff(ends))
    middle = np.where(moved, ends[1:] - middle_at, 0)
    text = np.concatenate([[0], np.cumsum(np.diff(ends) - 3 * WIDTH * moved)])
    starts = np.stack([text[:-1], text[:-1] + prefix, text[:-1] + prefix + middle], 1).ravel()
    sources = np.stack([prefix_at, np.where(moved, middle_at, ends[1:]), np.where(moved, suffix_at, ends[1:])], 1).ravel()
    return as_texts(data[places(starts, sources, int(text[-1]))], text)


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, moved: int = 90, suffix_first: int = 20) -> DataFrame:
    """Replace the column ``text`` by its fill-in-the-middle form.

    Adds ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. About
    ``moved`` percent of the texts change; of these, ``suffix_first`` percent have the suffix
    in front (``spm``), the others the prefix (``psm``). Cuts and forms depend on the key and
    the seed alone; a null key counts as an empty one. Texts that are null, empty or contain a
    marker stay ``plain``, without lengths. Other columns stay, unless named like new ones.
    """
    ship_package(docs.sparkSession)
    first, second, third, fourth = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    fixed = reduce(or_, [F.contains(whole, F.lit(m)) for m in MARKERS], whole == "") | (third % 100 >= moved)
    form = F.when(fixed, PLAIN).when(fourth % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    own = {"_text": whole, "_form": form, "_first": first, "_second": second}
    ready = docs.withColumns(own).drop(text, *added)
    kept = [f for f in ready.schema.fields if f.name not in own]

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            forms = part.column("_form").to_numpy(zero_copy_only=False)
            n, prefix, middle, output = rearranged(part.column("_text"), forms, part.column("_first").to_numpy(), part.column("_second").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*[part.column(f.name) for f in kept], n, part.column("_form"), prefix, middle, output], [*[f.name for f in kept], *added])

    schema = StructType([*kept]).add("n", LongType()).add("form", StringType()).add(
        "prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())
    return ready.mapInArrow(batch, schema)


def restore(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Add ``restored``, the text that ``rearrange`` was given (null as empty)."""
    ship_package(docs.sparkSession)
    docs = docs.drop("restored")

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, output):
            texts = restored(part.column(output), part.column(form).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "restored"])

    return docs.mapInArrow(batch, StructType([*docs.schema.fields]).add("restored", StringType()))
