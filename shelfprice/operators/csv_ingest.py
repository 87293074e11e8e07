"""Parsing raw CSV listing uploads held in a file-store table (one row per file).

Files are independent, bounded units (a few thousand records), so each one is
decoded and split into records inside its own task by a ``mapInPandas`` step
that yields one row per file with its records as ``array<array<string>>``.
Typing (NULL markers, number checks, casts) and the per-file counts are plain
Spark SQL expressions over that array, so only the decoding and quote-aware
record splitting run in Python.
"""

from __future__ import annotations

import csv
import io
import re
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Field values read as missing (the usual CSV NA markers), blanks not trimmed.
NULL_MARKERS = ["", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "None",
                "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

LISTING_FIELDS = ["sample_id", "catalog_content", "image_link", "price"]

PARSED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("encoding", StringType()),
    StructField("header", ArrayType(StringType())),
    StructField("rows", ArrayType(ArrayType(StringType()))),
])


def split_records(text: str) -> list[list[str]]:
    """Records of a CSV text as lists of fields of any length.  CRLF or LF ends a record;
    a lone CR is part of its field."""
    csv.field_size_limit(sys.maxsize)
    mark = next(chr(c) for c in range(0xE000, 0xF900) if chr(c) not in text)
    lines = io.StringIO(re.sub("\r(?!\n)", mark, text), newline="")
    recs = [[field.replace(mark, "\r") for field in rec] for rec in csv.reader(lines)]
    if recs and recs[-1] == []:
        recs.pop()
    return recs


def _parse_files(batches):
    import pandas as pd

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            raw = bytes(content) if content is not None else b""
            try:
                text, enc = raw.decode("utf-8"), "utf-8"
            except UnicodeDecodeError:
                text, enc = raw.decode("iso-8859-1"), "iso-8859-1"
            if text.startswith("﻿"):
                text = text[1:]
            recs = split_records(text)
            header = recs[0] if recs else []
            out.append((path, enc, header, [list(r) for r in recs[1:]]))
        yield pd.DataFrame(out, columns=["path", "encoding", "header", "rows"])


def parse_files(files: DataFrame) -> DataFrame:
    """``path, encoding, header, rows``: each file decoded (UTF-8 without BOM, else
    ISO-8859-1) and split into records of raw string fields."""
    return files.select("path", "content").mapInPandas(_parse_files, PARSED_SCHEMA)


def _field(name: str) -> Column:
    """Raw field ``name`` of the current record by its header position, NULL marker as NULL."""
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    v = F.when((pos > 0) & (pos <= F.size("fields")), F.element_at("fields", F.greatest(pos, F.lit(1))))
    return F.when(~v.isin(*NULL_MARKERS), v)


def _number(v: Column, dtype: str) -> Column:
    """The field as a number when, blanks trimmed, it is a plain decimal; an integer
    type takes only integral values (a zero fraction allowed)."""
    t = F.trim(v)
    if dtype == "double":
        return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    whole = F.regexp_replace(t, r"\.0*$", "")
    return F.when(t.rlike(PLAIN_DECIMAL) & whole.rlike(r"^[+-]?[0-9]+$"), whole.try_cast(dtype))


def typed_records(parsed: DataFrame) -> DataFrame:
    """``path, record, sample_id, catalog_content, image_link, price``: one row per data
    record that has no more fields than the header; ``record`` counts dropped ones."""
    recs = parsed.select("path", "header", F.posexplode("rows").alias("_pos", "fields"))
    kept = recs.where(F.size("fields") <= F.size("header"))
    return kept.select(
        "path", (F.col("_pos") + 1).cast("long").alias("record"),
        _number(_field("sample_id"), "long").alias("sample_id"),
        _field("catalog_content").alias("catalog_content"),
        _field("image_link").alias("image_link"),
        _number(_field("price"), "double").alias("price"))


def file_encodings(parsed: DataFrame) -> DataFrame:
    """``path, encoding, records, dropped, padded`` per file."""
    n = F.size("header")
    return parsed.select(
        "path", "encoding", F.size("rows").cast("long").alias("records"),
        F.size(F.filter("rows", lambda r: F.size(r) > n)).cast("long").alias("dropped"),
        F.size(F.filter("rows", lambda r: F.size(r) < n)).cast("long").alias("padded"))
