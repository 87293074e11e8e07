"""Align two tokenizers' tokens over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two are
linked, and these places cut the text into groups of tokens that cover the same bytes.

How often two ids are linked comes from an inverted index.  Documents are numbered within
blocks.  For each pair of ids a block holds one compressed bitmap of the documents that have it,
and one more for each binary digit of the links beyond the first.  Counting the bits of all blocks
gives documents and links of each pair; walking the bitmaps again brings the pairs' counts back to
the documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BLANK = "▁"
ENCODE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 24
BLOCK_ROWS = 1 << 16
DENSE_BYTES = BLOCK_ROWS // 8
ROW_TYPE = ("block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "a int, b int, digit int, bitmap binary")


@lru_cache(maxsize=1)
def _tokenizers(byte_bpe: bytes, piece_model: bytes) -> tuple:
    """Both tokenizers, and for each the bytes and the number of bytes of every id."""
    first = Tokenizer.from_str(byte_bpe.decode())
    first.encode_special_tokens = True
    # byte-level vocabularies write printable Latin-1 as itself and the other bytes, in order, as U+0100 onwards
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in json.loads(byte_bpe)["added_tokens"]}
    parts_a = [b""] * first.get_vocab_size()
    for token, i in first.get_vocab().items():
        parts_a[i] = token.encode() if token in special else bytes(to_byte[c] for c in token)
    second = SentencePieceProcessor(model_proto=piece_model)
    parts_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace(BLANK, " ").encode()
               for i in range(second.get_piece_size())]
    return first, second, parts_a, parts_b, *(np.array([len(p) for p in parts]) for parts in (parts_a, parts_b))


def _encoded(texts: list[str | None], tools: tuple) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """Ids of each text by both tokenizers; none where their bytes are not the text's."""
    first, second, parts_a, parts_b, *_ = tools
    some = [t for t in texts if t]
    found = zip(some, first.encode_batch_fast([" " + t for t in some], add_special_tokens=False), second.encode(some, num_threads=1))
    for text in texts:
        if not text:
            yield None
            continue
        _, a, b = next(found)
        raw, a = b" " + text.encode(), a.ids
        same = b"".join(map(parts_a.__getitem__, a)) == raw and b"".join(map(parts_b.__getitem__, b)) == raw
        yield (np.array(a), np.array(b)) if same else None


def align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places, in both id sequences, of the tokens that end together."""
    end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    at_b = np.searchsorted(end_b, end_a)
    together = end_b[at_b] == end_a
    return np.flatnonzero(together), at_b[together]


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers, group by group."""

    def __init__(self, ids: int):
        self.ids = ids
        self.parts = [f"{i}{mark}" for mark in ",|;" for i in range(ids)]

    def text(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> str:
        marked_a, marked_b = a.copy(), b.copy()
        marked_a[at_a] += self.ids
        marked_b[at_b] += 2 * self.ids
        order_a, order_b = np.arange(len(a)), np.arange(len(b))
        both = np.empty(len(a) + len(b), dtype=np.int64)
        both[order_a + np.append(0, at_b + 1)[np.searchsorted(at_a, order_a)]] = marked_a
        both[order_b + (at_a + 1)[np.searchsorted(at_b, order_b)]] = marked_b
        return "".join(map(self.parts.__getitem__, both.tolist()))[:-1]


def _rows(n: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """A batch of ``ROW_TYPE`` with nulls in the columns that are not given."""
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in ROW_TYPE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], types[kind]) if name in columns else pa.nulls(n, types[kind])
                                       for name, kind in fields], [name for name, _ in fields])


def _bitmaps(block: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Bitmaps of a block's links, which hold the two ids and the document's slot in 24, 24 and 16 bits.

    Digit 0 marks the documents with the pair, digit k those where bit k - 1 of the number of further
    links is set.  Few slots are a sorted list of 16-bit numbers, many are one bit a slot.
    """
    posting, times = np.unique(np.concatenate(links), return_counts=True)
    for digit in range(1 + int(times.max(initial=1) - 1).bit_length()):
        have = posting if digit == 0 else posting[((times - 1) >> (digit - 1)) & 1 == 1]
        pair, slot = have >> 16, (have & 0xFFFF).astype("<u2")
        at = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))[:len(pair)]
        ends = np.append(at, len(pair))
        bitmap = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(slot)])
        dense = np.diff(ends) >= DENSE_BYTES // 2
        if dense.any():
            bits = np.zeros((dense.sum(), BLOCK_ROWS), dtype=bool)
            for row, i in zip(bits, np.flatnonzero(dense)):
                row[slot[ends[i]:ends[i + 1]]] = True
            bitmap = pc.replace_with_mask(bitmap, pa.array(dense), pa.array([np.packbits(row).tobytes() for row in bits], pa.binary()))
        yield _rows(len(at), block=np.full(len(at), block), a=pair[at] >> 24, b=pair[at] & 0xFFFFFF,
                    digit=np.full(len(at), digit), bitmap=bitmap)


def _align_block(block: int, slot: int, ids: list, texts: list, tools: tuple, writer: GroupWriter, links: list) -> pa.RecordBatch:
    """Rows of the documents of one block, from ``slot`` on; their links are added to ``links``."""
    counts, groups = [], []
    for i, found in enumerate(_encoded(texts, tools)):
        if found is None:
            counts.append((0, 0, 0))
            groups.append("")
            continue
        a, b = found
        at_a, at_b = align(a, b, *tools[4:])
        counts.append((len(a), len(b), len(at_a)))
        groups.append(writer.text(a, b, at_a, at_b))
        links.append(a[at_a] << 40 | b[at_b] << 16 | slot + i)
    n_a, n_b, n = np.array(counts).T
    return _rows(len(ids), block=np.full(len(ids), block), slot=np.arange(slot, slot + len(ids)), doc_id=ids, n_a=n_a, n_b=n_b,
                 n_groups=n, n_links=n, groups=groups)


def _slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list, int]]:
    """Ids, texts and bytes of a few rows at a time: up to ``most`` bytes, or one text."""
    for batch in batches:
        size = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(size, size[row] + most, "right")) - 1)
            part = batch.slice(row, end - row)
            yield part.column("doc_id").to_pylist(), part.column("text").to_pylist(), int(size[end] - size[row])
            row = end


def _index(byte_bpe: bytes, piece_model: bytes, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(byte_bpe, piece_model)
        writer = GroupWriter(max(len(tools[2]), len(tools[3])))
        block, slot, size, links = TaskContext.get().partitionId() << 32, 0, 0, []
        for ids, texts, n_bytes in _slices(batches, min(ENCODE_BYTES, block_bytes)):
            if slot and (size + n_bytes > block_bytes or slot + len(ids) > BLOCK_ROWS):
                if links:
                    yield from _bitmaps(block, links)
                block, slot, size, links = block + 1, 0, 0, []
            yield _align_block(block, slot, ids, texts, tools, writer, links)
            slot, size = slot + len(ids), size + n_bytes
        if links:
            yield from _bitmaps(block, links)
    return run


def bits_set(bitmap: Column) -> Column:
    """Documents in a bitmap."""
    return F.when(F.length(bitmap) < DENSE_BYTES, F.length(bitmap) / 2).otherwise(F.bitmap_count(bitmap)).cast("long")


def _times(digit: Column) -> Column:
    """Links that each document of a bitmap stands for."""
    return F.when(digit == 0, F.lit(1)).otherwise(F.pow(F.lit(2), digit - 1)).cast("long")


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, documents, links, best``: how often two ids are linked; ``best`` if no id is linked to ``b`` more often."""
    counts = index.where("bitmap is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("digit") == 0, bits_set(F.col("bitmap")))).alias("documents"),
        F.sum(bits_set(F.col("bitmap")) * _times(F.col("digit"))).alias("links"))
    # at most one row for each id of the first vocabulary
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def _return_scores(block: pa.Table) -> pa.Table:
    """Sums over the links of each document of one block."""
    links, times, best = (block.column(c).to_numpy() for c in ("links", "times", "best"))
    total, n_best = np.zeros(BLOCK_ROWS, dtype=np.int64), np.zeros(BLOCK_ROWS, dtype=np.int64)
    size = pc.binary_length(block.column("bitmap")).to_numpy()
    few = size < DENSE_BYTES
    slots = np.frombuffer(b"".join(block.column("bitmap").filter(pa.array(few)).to_pylist()), dtype="<u2")
    np.add.at(total, slots, np.repeat((links * times)[few], size[few] // 2))
    np.add.at(n_best, slots, np.repeat((best * times)[few], size[few] // 2))
    for i in np.flatnonzero(~few):
        bits = np.unpackbits(np.frombuffer(block.column("bitmap")[i].as_py(), dtype=np.uint8)).astype(np.int64)
        total += bits * links[i] * times[i]
        n_best += bits * best[i] * times[i]
    slot = np.flatnonzero(total)
    return pa.table({"block": np.full(len(slot), block.column("block")[0].as_py()), "slot": slot.astype(np.int32),
                     "n_best": n_best[slot], "count_sum": total[slot]})


def align_tokenizers(docs: DataFrame, byte_bpe: bytes, piece_model: bytes, folder: str, groups: Column | None = None,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a SentencePiece model (B) line up in each document.

    Each text is encoded with one blank before it and without special tokens.  Returns ``doc_id, n_a,
    n_b, n_groups, n_links, n_best, count_sum, groups``.  Links are pairs of tokens that end together;
    ``count_sum`` adds up how often the ids of each link are linked in the whole table, and ``n_best``
    counts the links whose id of B is linked to no other id of A more often.  ``groups`` lists the ids
    as ``a1,a2|b1;a3|b2,b3``; pass an expression over it to keep something shorter.

    Texts that are null or empty, or whose tokens do not spell them exactly, have no tokens, zeros and
    an empty ``groups``.  ``block_bytes`` bounds the text of one block of the index.  Every row counts, repeated ones too; other columns are ignored; an empty table
    gives an empty result.  The index is written to ``folder``; :func:`pair_counts` reads it.
    """
    spark = docs.sparkSession
    index = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _index(byte_bpe, piece_model, block_bytes), ROW_TYPE)
    index.withColumn("groups", F.col("groups") if groups is None else groups).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    postings = index.where("bitmap is not null").select("block", "a", "b", _times(F.col("digit")).alias("times"), "bitmap")
    scores = (postings.join(pair_counts(index).drop("documents"), ["a", "b"]).groupBy("block")
              .applyInArrow(_return_scores, "block long, slot int, n_best long, count_sum long"))
    rows = index.where("slot is not null").select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return rows.join(scores, ["block", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups")
