"""Remove passages that also occur in an earlier document.

A passage is any ``window`` consecutive words.  Comparing all of them would take a row for
each word of the corpus.  Instead each text is parsed by recompression: runs of equal symbols
and then pairs of symbols get new names, a few times over.  A name is a hash of what it stands
for, so all tasks give equal names without asking each other, and equal passages hold equal
symbols wherever their words alone decide the parse.  Each window is led by the lowest such
symbol in it.  Consecutive windows with one leader form a region, and a region is one row.

Regions that occur as a whole in an earlier document are settled by these rows.  Only where a
leader's surroundings occur in different regions, at the ends of a repeated passage, are single
windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 3
SLICE_WORDS = 1 << 18
REGION_TYPE = "doc_id long, copy long, leader long, r1 long, r2 long, first int, last int"
WINDOW_TYPE = "doc_id long, copy long, w1 long, w2 long, first int"

_STEPS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)]
_NONE = np.uint64(0)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parse(words: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a sequence of word hashes: names, and the words ``[low, high)`` that decide each.

    0 stands between texts and at both ends; it never joins a run or pair.
    """
    name, low, high = words, np.arange(len(words)), np.arange(1, len(words) + 1)
    for _ in range(rounds):
        at = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (name[1:] == _NONE)))
        size = np.diff(np.append(at, len(name)))
        low, high = low[np.maximum(at - 1, 0)], high[np.minimum(at + size, len(name) - 1)]
        name = np.where(name[at] == _NONE, _NONE, _mix(name[at] + size.astype(np.uint64) * _STEPS[0]))

        opens = (name >> np.uint64(63)).astype(bool)
        closes = ~opens & (name != _NONE)
        pair = np.append(opens[:-1] & closes[1:], False)
        after, before = np.append(np.arange(1, len(name)), len(name) - 1), np.maximum(np.arange(len(name)) - 1, 0)
        keep = ~np.append(False, pair[:-1])
        new = np.where(pair, _mix(name * _STEPS[1] + name[after]), name)
        low, high, name = np.where(closes, low[before], low)[keep], np.where(opens, high[after], high)[keep], new[keep]
    return name, low, high


def digests(words: np.ndarray, step: np.uint64) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit digests of the words ``[start, end)`` for arrays of both."""
    def powers(base: int) -> np.ndarray:
        out = np.full(len(words) + 1, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    total = np.append(_NONE, np.cumsum(words * powers(int(step))[:-1]))
    back = powers(pow(int(step), -1, 1 << 64))
    return lambda start, end: _mix((total[end] - total[start]) * back[start])


def leaders(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window start the symbol that leads it, or -1; and all symbols' ``low`` and ``high``."""
    name, low, high = parse(words)
    first = np.searchsorted(low, starts)
    last = np.searchsorted(high, starts + window, "right") - 1
    best = np.full(len(starts), -1)
    lowest, span, size = np.arange(len(name)), 1, last - first + 1
    while (size >= span).any():
        here = np.flatnonzero((size >= span) & (size < 2 * span))
        a, b = lowest[first[here]], lowest[last[here] - span + 1]
        best[here] = np.where(name[a] <= name[b], a, b)
        left, right = lowest[:-span], lowest[span:]
        lowest = np.append(np.where(name[left] <= name[right], left, right), lowest[len(lowest) - span:])
        span *= 2
    return best, low, high


def _regions(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Leader, digests, and first and last window start of each region of texts set apart by 0."""
    edge = np.append(0, np.cumsum(words == _NONE))
    starts = np.flatnonzero(edge[window:] == edge[:-window]) if len(words) >= window else np.empty(0, np.int64)
    best, low, high = leaders(words, starts, window)
    one, two = (digests(words, step) for step in _STEPS)
    own = one(starts, starts + window)
    # a window without a leader is led by its own digest
    head = np.append(True, (np.diff(starts) > 1) | (np.diff(best) != 0) | ((best[1:] < 0) & (own[1:] != own[:-1])))[:len(starts)]
    at = np.flatnonzero(head)
    end = np.append(at[1:], len(starts)) - 1
    leader = best[at]
    alone = leader < 0
    first, last = starts[at], starts[end]
    stop = np.where(alone, first, last) + window
    return np.where(alone, own[at], one(low[leader], high[leader])), one(first, stop), two(first, stop), first, last


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Word hashes of a few rows at a time, set apart by 0, with each row's first place and the first row's number."""
    lists = batch.column("words")
    offsets = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_WORDS, "right")) - 1)
        part = values[offsets[row]:offsets[end]]
        bounds = offsets[row:end + 1] - offsets[row]
        yield np.insert(np.where(part == _NONE, np.uint64(1), part), bounds, _NONE), bounds[:-1] + np.arange(1, end - row + 1), row
        row = end


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    names = [c.split()[0] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, pa.int32() if n in ("first", "last") else pa.int64())
                                       for n, c in zip(names, columns)], names)


def _find_regions(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            ids, copies = (batch.column(c).to_numpy() for c in ("doc_id", "copy"))
            for words, places, row in _slices(batch):
                *keys, first, last = _regions(words, window)
                doc = np.searchsorted(places, first, "right") - 1
                yield _batch(REGION_TYPE, [ids[row + doc], copies[row + doc], *keys, first - places[doc], last - places[doc]])
    return run


def _find_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            ids, copies = (batch.column(c).to_numpy() for c in ("doc_id", "copy"))
            spans = batch.column("spans")
            ends, values = spans.offsets.to_numpy(), spans.values
            for words, places, row in _slices(batch):
                part = slice(ends[row], ends[row + len(places)])
                doc = np.repeat(np.arange(len(places)), np.diff(ends[row:row + len(places) + 1]))
                first, last = (values.field(i).to_numpy()[part] + places[doc] for i in (0, 1))
                size = last - first + 1
                start = np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
                doc = np.repeat(doc, size)
                yield _batch(WINDOW_TYPE, [ids[row + doc], copies[row + doc], *[digests(words, s)(start, start + window) for s in _STEPS],
                                           start - places[doc]])
    return run


def _hashed(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, words``: hashes of each text's words; ``copy`` tells texts with one id apart."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def repeated_spans(docs: DataFrame, folder: str, window: int = 50) -> DataFrame:
    """``doc_id, copy, first, last``: starts of the windows that also begin in a document with a smaller id."""
    spark = docs.sparkSession
    hashed = _hashed(docs)
    hashed.where(F.size("words") >= window).mapInArrow(_find_regions(window), REGION_TYPE).write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")
    region = ["leader", "r1", "r2"]
    kinds = regions.groupBy(region).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    mixed = (kinds.groupBy("leader").agg(F.min("first_doc").alias("a"), F.max("first_doc").alias("b"))
             .where("a < b").select("leader", F.lit(True).alias("mixed")))
    shared = kinds.join(mixed, "leader", "left").where("mixed or first_doc < last_doc").drop("last_doc")
    regions.join(shared, region).select("doc_id", "copy", "first", "last", "first_doc", "mixed").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    open_ = (shared.where("mixed and doc_id = first_doc").groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    (hashed.join(open_, ["doc_id", "copy"]).dropDuplicates(["doc_id", "copy"]).mapInArrow(_find_windows(window), WINDOW_TYPE)
     .write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows")
    known = (windows.groupBy("w1", "w2").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .where("first_doc < last_doc").drop("last_doc"))
    single = windows.join(known, ["w1", "w2"]).where("doc_id > first_doc")
    return (shared.where("doc_id > first_doc").select("doc_id", "copy", "first", "last")
            .unionByName(single.select("doc_id", "copy", "first", F.col("first").alias("last"))))


def _without(window: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.large_binary()), spans):
            words = (text.as_py() or b"").split()
            if found.is_valid:
                first, last = (found.values.field(i).to_numpy() for i in (0, 1))
                change = np.bincount(first, minlength=len(words) + 1) - np.bincount(last + window, minlength=len(words) + 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            else:
                kept = words
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, kept = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "text"])
    return cut


def remove_repeated_passages(docs: DataFrame, folder: str, window: int = 50) -> DataFrame:
    """Every document without the words of passages that an earlier document holds too.

    Returns ``doc_id, n_words, n_removed, text``; ``text`` is the kept words joined by one blank.
    A word (characters other than blank, tab and line ends, case kept) goes if any window of
    ``window`` words over it also begins in a document with a smaller id.  Windows are judged on
    the input, not on what is left.

    Null texts count as empty.  Rows with a null id are neither searched nor cut.  Rows with one id
    do not count as earlier than each other.  Other columns are ignored; an empty table gives an
    empty result.  Steps between are written to ``folder``.
    """
    spans = (repeated_spans(docs, folder, window).groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("copy"))
    type_ = "struct<n_words: long, n_removed: long, text: string>"
    cut: Column = F.arrow_udf(_without(window), type_)("text", "spans")
    return texts.join(spans, ["doc_id", "copy"], "left").select("doc_id", cut.alias("kept")).select("doc_id", "kept.*")
