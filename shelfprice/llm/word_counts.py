"""Hashed words and simple figures of many texts at once, by numpy over their characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

WORDS = 1 << 18     # hashes of words, few of which share one
BUCKETS = 1 << 14   # groups of 16 of them
PIECE = 1 << 17   # characters looked at together; a word at such a cut in a longer text counts as two
OTHER, BLANK, LOWER, UPPER, DIGIT, MARK = range(6)
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with mixed bits


@dataclass
class Measures:
    """Figures of each text, and its hashed words as rows of a sparse matrix of unit length."""
    letters: np.ndarray    # share of the characters
    upper: np.ndarray
    marks: np.ndarray      # programming and layout marks per word
    repeated: np.ndarray   # share of words that repeat the one before
    n_words: np.ndarray
    distinct: np.ndarray
    row: np.ndarray        # of each entry: text, bucket and value
    bucket: np.ndarray
    value: np.ndarray
    word_row: np.ndarray   # every distinct word hash of each text
    word: np.ndarray


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chars = [chr(c) for c in range(1 << 16)]
    kind = [BLANK if c.isspace() else UPPER if c.isupper() else LOWER if c.isalpha() else DIGIT if c.isdigit()
            else MARK if c in "#$%&*!|<>{}=~^\\" else OTHER for c in chars]
    lower = [ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars]
    powers = np.cumprod(np.full(4096, FACTOR | np.uint64(2), dtype=np.uint64), dtype=np.uint64)
    return np.array(kind, np.uint8), np.array(lower, np.uint64), powers


def _hashes(first: np.ndarray, used: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run starts, and a hash of its ``used`` symbols; ``first`` marks the starts."""
    at = np.flatnonzero(used)
    begin = np.flatnonzero(first[at])
    if not len(begin):
        return at[begin], np.empty(0, np.uint64)
    powers = _characters()[2]
    turn = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    return at[begin], np.add.reduceat((symbol[at] + np.uint64(1)) * powers[turn % len(powers)], begin)


def _starts(inside: np.ndarray) -> np.ndarray:
    return inside & ~np.concatenate([[False], inside[:-1]])


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), PIECE):
            part = text[at:at + PIECE]
            if parts and size + len(part) > PIECE:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(part)
            size += len(part)
    if parts:
        yield owners, parts


def measure(texts: list[str]) -> Measures:
    """Figures and hashed words of ``texts``.

    Words count twice: as lower-case letters, and as a form in which runs of small letters,
    capitals and digits are one symbol each.  A word that repeats the one before has a form of its own.
    """
    kinds, lower, _ = _characters()
    n = len(texts)
    chars = np.zeros((6, n))
    words, tokens = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))], [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for owners, parts in _pieces(texts):
        code = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le"), np.uint32)
        owner = np.repeat(owners, [len(p) + 1 for p in parts])
        small = np.minimum(code, (1 << 16) - 1)
        kind, letter = kinds[small], lower[small]
        chars += np.bincount(kind * np.int64(n) + owner, minlength=6 * n).reshape(6, n)
        chars[BLANK] -= np.bincount(owners, minlength=n)  # the line ends put in between

        solid, alpha = kind != BLANK, (kind == LOWER) | (kind == UPPER)
        start = _starts(solid)
        at, word = _hashes(start, solid, letter)
        same = np.zeros(len(at), bool)
        same[1:] = (word[1:] == word[:-1]) & (owner[at[1:]] == owner[at[:-1]])
        plain = alpha | (kind == DIGIT)
        symbol = np.where(plain, kind, code + 6).astype(np.uint64)
        again = np.zeros(len(code), bool)
        again[1:] = plain[1:] & (symbol[1:] == symbol[:-1])
        _, form = _hashes(start, solid & ~again, symbol)
        words.append((owner[at], word, same))
        tokens.append((owner[at], np.where(same, np.uint64(1), form * FACTOR)))
        at, run = _hashes(_starts(alpha), alpha, letter)
        tokens.append((owner[at], run))

    owner, solid, same = map(np.concatenate, zip(*words))
    n_words = np.bincount(owner, minlength=n)
    _, once = np.unique(solid * FACTOR + owner.astype(np.uint64) * (FACTOR >> np.uint64(7)), return_index=True)
    size = np.maximum(chars.sum(axis=0), 1)
    token_owner, token = map(np.concatenate, zip(*tokens))
    word = ((token ^ (token >> np.uint64(29))) * FACTOR >> np.uint64(46)).astype(np.int64)
    words, count = np.unique(token_owner * WORDS + word, return_counts=True)
    key, first = np.unique(words // (WORDS // BUCKETS), return_index=True)
    row, value = key // BUCKETS, np.sqrt(np.add.reduceat(count, first) if len(first) else count)
    value /= np.sqrt(np.bincount(row, value * value, minlength=n))[row]
    return Measures((chars[LOWER] + chars[UPPER]) / size, chars[UPPER] / size, chars[MARK] / np.maximum(n_words, 1),
                    np.bincount(owner, same, minlength=n) / np.maximum(n_words, 1), n_words,
                    np.bincount(owner[once], minlength=n), row, key % BUCKETS, value, words // WORDS, words % WORDS)
