"""Rearrange texts for fill-in-the-middle training.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle goes
last, behind marks, so that a model learns to fill gaps.  A token is a run of the letters
A-Z and a-z, or any other single character.

Where the boundaries lie is kept as a learned index: straight lines that give each
boundary's place in the text from its rank, each wrong by ``MAX_ERROR`` at most, and one
byte for each boundary that corrects the guess exactly.  Stored with the documents, the
index serves any number of passes with new cuts, and no text is split into tokens again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERROR = 126
FIRST_REACH = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INDEX_TYPE = "struct<lines: array<struct<rank: int, place: int, slope: double>>, corrections: array<tinyint>>"


def token_boundaries(text: bytes) -> np.ndarray:
    """Places, in characters, where the tokens of a UTF-8 text begin, then the text's length."""
    data = np.frombuffer(text, dtype=np.uint8)
    letter = ((data | 32) - np.uint8(97)) < 26
    starts = np.ones(len(data), dtype=bool)
    starts[1:] = ~(letter[1:] & letter[:-1])
    whole = starts[(data & 0xC0) != 0x80]
    return np.append(np.flatnonzero(whole), len(whole)).astype(np.int32)


def fit_lines(places: np.ndarray) -> tuple[list[tuple[int, int, float]], np.ndarray]:
    """Lines ``(first rank, its place, slope)`` through sorted places, and each place's correction.

    A line goes on as long as some slope keeps all its places within ``MAX_ERROR``.
    """
    lines, corrections = [], np.zeros(len(places), dtype=np.int8)
    first = 0
    while first < len(places):
        low, high, end, reach = 0.0, np.inf, first + 1, FIRST_REACH
        while end < len(places):
            steps = np.arange(end, min(end + reach, len(places))) - first
            rise = (places[end:end + reach] - places[first]).astype(float)
            lows = np.maximum(np.maximum.accumulate((rise - MAX_ERROR) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + MAX_ERROR) / steps), high)
            fits = int(np.searchsorted(lows > highs, True))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(steps):
                break
            reach *= 2
        slope = float(low + high) / 2 if end > first + 1 else 0.0
        guess = np.floor(slope * np.arange(end - first) + 0.5)
        corrections[first:end] = places[first:end] - places[first] - guess
        lines.append((first, int(places[first]), slope))
        first = end
    return lines, corrections


def _index(texts: pa.Array) -> pa.Array:
    lines, corrections, line_ends, ends = [], [], [0], [0]
    for text in texts.cast(pa.large_binary()):
        found, exact = fit_lines(token_boundaries(text.as_py() or b""))
        lines += found
        corrections.append(exact)
        line_ends.append(len(lines))
        ends.append(ends[-1] + len(exact))
    rank, place, slope = zip(*lines) if lines else ((), (), ())
    line = pa.StructArray.from_arrays([pa.array(rank, pa.int32()), pa.array(place, pa.int32()), pa.array(slope, pa.float64())],
                                      ["rank", "place", "slope"])
    bytes_ = pa.array(np.concatenate(corrections) if corrections else np.empty(0, np.int8))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(line_ends, pa.int32()), line),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), bytes_)], ["lines", "corrections"])


def boundary_index(text: Column) -> Column:
    """The learned index of a text's token boundaries; a null text counts as empty."""
    def index(texts: pa.Array) -> pa.Array:
        return _index(texts)
    return F.arrow_udf(index, INDEX_TYPE)(text)


def n_tokens(index: Column) -> Column:
    """Number of tokens of an indexed text."""
    return (F.size(index["corrections"]) - 1).cast("long")


def boundary_place(index: Column, rank: Column) -> Column:
    """Characters before the token of that rank (from 0; the number of tokens gives the text's end)."""
    line = F.element_at(F.filter(index["lines"], lambda s: s["rank"] <= rank), -1)
    return F.transform(F.array(line), lambda s: s["place"] + F.floor(s["slope"] * (rank - s["rank"]) + 0.5)
                       + F.get(index["corrections"], rank.cast("int")))[0].cast("long")


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each document's text, rearranged: ``doc_id, n, form, prefix_chars, middle_chars, text, output``.

    ``n`` is the number of tokens.  The cuts and the form depend on ``seed`` and the id alone, so a
    new seed gives new cuts.  Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix,
    middle; ``plain`` leaves the text as it is and has no cuts.  Besides the share that is drawn,
    empty texts and texts that hold one of the marks stay plain.

    A null text counts as empty, a null id draws like an empty one, repeated rows are treated
    alike, and other columns are ignored.  An empty table gives an empty result.  ``docs`` may
    bring a stored index in a column ``boundaries``.
    """
    text = F.coalesce("text", F.lit(""))
    index = F.col("boundaries") if "boundaries" in docs.columns else boundary_index(text)
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(draws, 8 * i - 7, 8), 16, 10).cast("long")

    indexed = docs.select("doc_id", text.alias("text"), index.alias("index")).withColumn("n", n_tokens(F.col("index")))
    marked = F.greatest(*[F.instr("text", mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (F.when((F.col("n") == 0) | marked | (draw(3) % 100 >= 100 - plain_percent), "plain")
            .when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    ranks = [draw(1) % (F.col("n") + 1), draw(2) % (F.col("n") + 1)]
    cut = indexed.select("doc_id", "text", "n", form.alias("form"), "index", F.least(*ranks).alias("r1"), F.greatest(*ranks).alias("r2"))
    placed = cut.select("doc_id", "text", "n", "form", *[
        F.when(F.col("form") != "plain", boundary_place(F.col("index"), F.col(rank))).alias(name) for rank, name in (("r1", "c1"), ("r2", "c2"))])
    prefix = F.substring("text", F.lit(1), F.col("c1").cast("int"))
    middle = F.substring("text", (F.col("c1") + 1).cast("int"), (F.col("c2") - F.col("c1")).cast("int"))
    suffix = F.substring("text", (F.col("c2") + 1).cast("int"), F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    return placed.select("doc_id", "n", "form", F.col("c1").alias("prefix_chars"), (F.col("c2") - F.col("c1")).alias("middle_chars"),
                         "text", output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    first, second = (F.when(form == "psm", a).otherwise(b) for a, b in ((PREFIX, SUFFIX), (SUFFIX, PREFIX)))
    after_first = F.substring(output, F.length(first) + 1, F.length(output))
    one = F.substring_index(after_first, MIDDLE, 1)
    middle = F.substring(after_first, F.length(one) + len(MIDDLE) + 1, F.length(output))
    at = F.when(form == "psm", F.instr(one, SUFFIX)).otherwise(F.instr(one, PREFIX))
    left, right = F.substring(one, F.lit(1), at - 1), F.substring(one, at + F.length(second), F.length(output))
    return (F.when(form == "psm", F.concat(left, middle, right)).when(form == "spm", F.concat(right, middle, left))
            .otherwise(output))
