"""Token counts that follow edits without encoding a document again.

A text splits into pre-tokens, which are encoded one by one.  Their sizes are kept in
blocks, the leaves of a segment tree with sums of characters and tokens.  An edit encodes
the pre-tokens it touches and those around it, up to the first old boundary that the new
text also has, and updates the sums on the way up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# the split pattern that belongs to the rank files
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 64
CACHE = 1 << 19


class PieceCounter(dict):
    """Tokens of each pre-token seen; forgets all when it holds ``CACHE`` of them."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE:
            self.clear()
        n = self[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class TokenTree:
    """Segment tree over the pre-tokens of one text."""

    def __init__(self, text: str, counter: PieceCounter):
        self.text, self.counter, self.encoded = text, counter, 0
        pieces = counter.split.findall(text)
        sizes = np.array([[len(p) for p in pieces], [counter[p] for p in pieces]], dtype=np.int64).reshape(2, -1)
        self.blocks = [sizes[:, i:i + BLOCK] for i in range(0, max(1, sizes.shape[1]), BLOCK)]
        self.leaves = 1 << (len(self.blocks) - 1).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), dtype=np.int64)
        self.sums[self.leaves:self.leaves + len(self.blocks)] = [b.sum(axis=1) for b in self.blocks]
        width = self.leaves
        while width > 1:
            width //= 2
            self.sums[width:2 * width] = self.sums[2 * width:4 * width].reshape(width, 2, 2).sum(axis=1)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _block_at(self, place: int) -> tuple[int, int]:
        """The block that holds character ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return min(node - self.leaves, len(self.blocks) - 1), start

    def _set(self, n: int, sizes: np.ndarray) -> None:
        self.blocks[n] = sizes
        node, change = n + self.leaves, sizes.sum(axis=1) - self.sums[n + self.leaves]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters at ``start`` by ``inserted``."""
        start = min(max(start, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - start)
        shift = len(inserted) - removed
        text = self.text[:start] + inserted + self.text[start + removed:]
        # a pre-token that ends two characters before the edit cannot change
        first, at = self._block_at(max(0, start - 2))
        if first and self.blocks[first - 1].size and at > start - 2:
            first, at = self._block_at(at - 1)
        ends = at + np.cumsum(self.blocks[first][0])
        kept = int(np.searchsorted(ends, start - 2, "right"))
        place = int(ends[kept - 1]) if kept else at
        if not kept and first:  # the block before may end within reach of the edit
            first -= 1
            while first and not self.blocks[first].size:
                first -= 1
            at -= int(self.blocks[first][0].sum())
            ends = at + np.cumsum(self.blocks[first][0])
            kept = int(np.searchsorted(ends, start - 2, "right"))
            place = int(ends[kept - 1]) if kept else at
        fresh: list[tuple[int, int]] = []
        last, old = first, at
        ends = set((old + np.cumsum(self.blocks[last][0])).tolist())
        while place < len(text):
            piece = self.counter.split.match(text, place)[0]
            fresh.append((len(piece), self.counter[piece]))
            self.encoded += len(piece)
            place += len(piece)
            while place - shift > old + int(self.blocks[last][0].sum()) and last + 1 < len(self.blocks):
                old += int(self.blocks[last][0].sum())
                last += 1
                ends = set((old + np.cumsum(self.blocks[last][0])).tolist())
            if place - shift >= start + removed and place >= start + len(inserted) and place - shift in ends:
                break
        tail = self.blocks[last][:, np.searchsorted(old + np.cumsum(self.blocks[last][0]), place - shift, "right"):]
        head = self.blocks[first][:, :kept]
        new = np.array(fresh, dtype=np.int64).reshape(-1, 2).T
        for n in range(first + 1, last + 1):
            self._set(n, self.blocks[n][:, :0])
        self._set(first, np.concatenate([head, new, tail], axis=1))
        self.text = text


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts of every row of ``docs`` before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start``, ``removed`` and
    ``inserted``, applied in order; positions beyond the text mean its end.  Returns
    ``doc_id``, ``n_tokens``, ``n_tokens_after`` and ``n_chars_encoded``, the characters that
    the edits made it encode again.  Null texts are empty, null edits change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = TokenTree(text.as_py() or "", counter)
                before = tree.tokens
                for e in edits.as_py() or []:
                    if e:
                        tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.tokens, tree.encoded))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]],
                ["doc_id", "n_tokens", "n_tokens_after", "n_chars_encoded"])

    edits = F.col("edits").cast("array<struct<start:int,removed:int,inserted:string>>").alias("edits")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits).mapInArrow(
        count, "doc_id long, n_tokens long, n_tokens_after long, n_chars_encoded long")
