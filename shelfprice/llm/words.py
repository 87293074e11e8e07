"""Word hashes of whole texts, computed on arrays.

A word is a maximal run of bytes other than blank and the control characters
0x09-0x0D, with A-Z lower-cased.  Every word gets a 64-bit hash, so later steps work
on arrays of numbers instead of strings.  Texts are read in blocks that end at a word
boundary: a text of any length needs working memory for one block and its hashes only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240601)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SHINGLE_STEPS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS["up"], _POWERS["down"] = _powers(_STEP, size), _powers(_INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of one block of bytes.

    A word's hash is the polynomial of its bytes: a difference of two prefix sums,
    shifted back to the word's start by a power of the inverse step.
    """
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    if not len(edge):
        return np.empty(0, dtype=np.uint64), edge
    start, end = edge[::2], edge[1::2]
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)), start


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """Hashes of the words of ``text``, in order (none for a null text)."""
    return next(words_of([text]))


def words_of(texts: Iterable[str | bytes | None]) -> Iterator[np.ndarray]:
    """Word hashes of each text in turn (none for a null text)."""
    for hashes, ends in _packed(texts):
        yield from np.split(hashes, ends[:-1])


def shingles_of(texts: Iterable[str | bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text in turn.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    for hashes, ends in _packed(texts):
        rolled = _shingles(hashes, width)
        start = 0
        for end in ends:
            n = end - start
            if n >= width:
                yield np.unique(rolled[start:end - width + 1])
            else:
                yield _shingles(hashes[start:end], n) if n else hashes[:0]
            start = end


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    n = max(0, len(words) - width + 1)
    out = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        out += words[i:i + n] * _SHINGLE_STEPS[i % 64]
    return mix(out)


def _packed(texts: Iterable[str | bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts, and where each text's words end among them."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
        if run and size + len(raw) > BLOCK_BYTES:
            yield _run_hashes(run)
            run, size = [], 0
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield _run_hashes(run)


def _run_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    if len(run) == 1:
        hashes = np.concatenate([_block_hashes(b)[0] for b in _blocks(run[0])] or [np.empty(0, np.uint64)])
        return hashes, np.array([len(hashes)])
    hashes, starts = _block_hashes(np.frombuffer(b"\n".join(run), dtype=np.uint8))
    return hashes, np.searchsorted(starts, np.cumsum([len(r) + 1 for r in run]))


def _blocks(raw: bytes) -> Iterator[np.ndarray]:
    """The bytes of a text in blocks that end after white space."""
    data = np.frombuffer(raw, dtype=np.uint8)
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gap = np.flatnonzero(_IS_SPACE[data[at:end]])
            if len(gap):
                end = at + int(gap[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, len(data))
        yield data[at:end]
        at = end
