"""Finds benchmark items inside training documents, with a few edits allowed.

An item of ``n`` characters that occurs with at most ``k`` edits shares at least
``n + 1 - q * (k + 1)`` of its q-grams with the text, all near one diagonal (text position
minus item position).  Shared q-grams are counted in overlapping diagonal bands; only
regions that reach that number are aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
LEAST_CHARS = 3 * Q        # shorter items say too little to tell a copy from chance
BLOCK_CHARS = 1 << 22      # items that every task holds at once
RUN_CHARS = 1 << 20
SLOTS = 1 << 22
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def normal_form(text: str | None) -> str:
    """Lower case, white space as single blanks."""
    return " ".join((text or "").lower().split())


def _grams(text: str) -> np.ndarray:
    """Hash of the q-gram at each position."""
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) * _MIX[0]
    one ^= one >> np.uint64(29)
    two = one[:-1] + one[1:] * _MIX[1]
    four = two[:-2] + two[2:] * _MIX[2]
    eight = four[:-4] + four[4:] * _MIX[3]
    out = eight[:-2] * _MIX[1] + two[8:]
    return out ^ (out >> np.uint64(32))


def align(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, and where that part ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    column = np.arange(len(codes) + 1)
    row = np.zeros(len(codes) + 1, dtype=np.int64)
    for i, char in enumerate(item, 1):
        new = np.minimum(row + 1, np.append(i, row[:-1] + (codes != ord(char))))
        row = np.minimum.accumulate(new - column) + column
    end = int(row.argmin())
    return int(row[end]), end


class ItemIndex:
    """Q-gram index over a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items = [(i, t) for i, t in ((i, normal_form(t)) for i, t in items) if len(t) >= LEAST_CHARS]
        size = np.array([len(t) for _, t in self.items], dtype=np.int64)
        self.edits = np.minimum((size * max_edits).astype(np.int64), (size + 1) // Q - 2)
        self.needed = size + 1 - Q * (self.edits + 1)
        grams = [_grams(t) for _, t in self.items]
        flat = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.grams = flat[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.slots = np.zeros(SLOTS, dtype=bool)
        self.slots[flat & np.uint64(SLOTS - 1)] = True

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item, edits, start and end of every region of ``text`` that holds an item."""
        if len(text) < LEAST_CHARS or not self.items:
            return
        grams = _grams(text)
        place = np.flatnonzero(self.slots[grams & np.uint64(SLOTS - 1)])
        low, high = (np.searchsorted(self.grams, grams[place], side) for side in ("left", "right"))
        each = high - low
        hit = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())
        item, width = self.item[hit], self.edits[self.item[hit]] + 1
        band = (np.repeat(place, each) - self.at[hit] + len(text)) // width  # never negative
        # each band overlaps the next, so edits cannot part a region's q-grams
        key, count = np.unique(np.concatenate([item << 40 | band, item << 40 | band - 1]), return_counts=True)
        done: dict[int, int] = {}
        for k in key[count >= self.needed[key >> 40]]:
            i, diagonal = int(k >> 40), int(k & (1 << 40) - 1)
            item_id, wanted = self.items[i]
            edits = int(self.edits[i])
            start = max(0, diagonal * (edits + 1) - len(text) - edits, done.get(i, 0))
            part = text[start:start + len(wanted) + 4 * (edits + 1)]
            found = part.find(wanted)
            used, end = (0, found + len(wanted)) if found >= 0 else align(wanted, part)
            if used <= edits:
                begin = end - align(wanted[::-1], part[:end][::-1])[1] if used else found
                done[i] = start + end
                yield item_id, used, start + begin, start + end


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.06) -> DataFrame:
    """Occurrences of ``benchmark`` items (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Both are compared in lower case with single blanks.  Returns ``doc_id``, ``item_id``,
    ``edits`` (at most ``max_edits`` of the item's length), ``start`` and ``end`` in that form.
    Null texts hold nothing, items under ``LEAST_CHARS`` characters are not searched for,
    repeated documents are reported each.  A benchmark of any size is searched block by block.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    chars = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-chars // BLOCK_CHARS))
    found = []
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items, max_edits))
        found.append(docs.mapInArrow(_search(index), "doc_id long, item_id long, edits long, start long, end long"))
    return reduce(DataFrame.union, found)


def _search(index):
    names = ["doc_id", "item_id", "edits", "start", "end"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, run, starts in _runs(batch.column("text")):
                for item, edits, start, end in index.value.find(run):
                    n = int(np.searchsorted(starts, start, "right")) - 1
                    rows.append((ids[first + n], item, edits, start - int(starts[n]), end - int(starts[n])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)], names)
    return search


def _runs(texts: pa.Array) -> Iterator[tuple[int, str, np.ndarray]]:
    """Texts put together in runs: number of the first, the run, and where each starts.

    Between two texts stand characters that no text in normal form has.
    """
    run: list[str] = []
    size = first = 0
    for n, text in enumerate(texts):
        form = normal_form(text.as_py())
        if run and size + len(form) > RUN_CHARS:
            yield first, (Q * "\n").join(run), _starts(run)
            run, size, first = [], 0, n
        run.append(form)
        size += len(form) + Q
    if run:
        yield first, (Q * "\n").join(run), _starts(run)


def _starts(run: list[str]) -> np.ndarray:
    return np.cumsum([0, *[len(t) + Q for t in run[:-1]]])
