"""Column expressions for the numeric text features of a listing.

All of them are built-in Spark expressions (Java regular expressions), so they run
inside whole-stage code generation with no Python in the loop.  Character classes
follow Python's ``str`` rules, written out explicitly because Java's ``\\s`` and
``\\d`` are ASCII-only:

- white space: tab, LF, VT, FF, CR, U+001C..U+001F, U+0085 and every Unicode
  separator (``\\p{Z}``, no-break space included);
- digits: Unicode decimal digits (``\\p{Nd}``); digit counts also take the
  superscript and subscript digits.

Extracted numbers may use any script's decimal digits; they are mapped to ASCII
digits with a translation table generated from the Unicode database before casting.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WORD = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"
DIGIT_CHAR = r"[\p{Nd}²³¹⁰⁴-⁹₀-₉]"
NUM = r"\p{Nd}"

# Pack count: digits, optional white space, then a pack word (lower-cased text).
PACK = rf"({NUM}+){WS}*(pcs|pack|x|units?)"
# Strict pack count on the text as written: pc / pcs in any case, or 'pack' / 'pcs'.
PACK_STRICT = rf"({NUM}+){WS}*([pP][cC][sS]?|pack|pcs)"
# Weight and volume: a number with optional decimals, white space, then the unit.
WEIGHT = rf"({NUM}+(?:\.{NUM}+)?){WS}*(kg|g|oz)"
VOLUME = rf"({NUM}+(?:\.{NUM}+)?){WS}*(ml|l|fl oz)"

# Unit factors to grams and millilitres.
GRAMS_PER_KG = 1000.0
GRAMS_PER_OZ = 28.3495
ML_PER_L = 1000.0
ML_PER_FL_OZ = 29.5735


@lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, from ``unicodedata``."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Map decimal digits of any script to ASCII ``0-9``."""
    src, dst = _digit_table()
    return F.translate(c, src, dst)


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def text_len(c: Column | str) -> Column:
    """Length in Unicode code points; NULL text counts as empty."""
    return F.length(_text(c)).cast("int")


def num_words(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.regexp_count(_text(c), F.lit(WORD)).cast("int")


def num_digits(c: Column | str) -> Column:
    """Number of decimal, superscript and subscript digit characters."""
    return F.regexp_count(_text(c), F.lit(DIGIT_CHAR)).cast("int")


def first_token(c: Column | str) -> Column:
    """First word of the text, a brand candidate; '' when there is none."""
    return F.regexp_extract(_text(c), WORD, 0)


def _first_number(text: Column, pattern: str, to: str) -> Column:
    raw = F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
    return ascii_digits(raw).try_cast(to)


def pack_quantity(c: Column | str) -> Column:
    """Number before the leftmost pack word in lower-cased text, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return _first_number(F.lower(c), PACK, "long")


def pack_quantity_strict(c: Column | str) -> Column:
    """Strict pack count on the text as written, defaulting to 1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_first_number(c, PACK_STRICT, "long"), F.lit(1).cast("long"))


def multipack_flag(quantity: Column | str) -> Column:
    """1 when the pack count exceeds one, else 0."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return F.when(q > 1, 1).otherwise(0).cast("int")


def _scaled_measure(c: Column | str, pattern: str, factors: dict[str, float]) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    value = _first_number(low, pattern, "double")
    unit = F.regexp_extract(low, pattern, 2)
    factor = F.lit(1.0)
    for name, f in factors.items():
        factor = F.when(unit == name, F.lit(f)).otherwise(factor)
    return value * factor


def weight_grams(c: Column | str) -> Column:
    """Leftmost number before kg, g or oz in lower-cased text, in grams; else NULL."""
    return _scaled_measure(c, WEIGHT, {"kg": GRAMS_PER_KG, "oz": GRAMS_PER_OZ})


def volume_ml(c: Column | str) -> Column:
    """Leftmost number before ml, l or fl oz in lower-cased text, in millilitres; else NULL."""
    return _scaled_measure(c, VOLUME, {"l": ML_PER_L, "fl oz": ML_PER_FL_OZ})


NUMERIC_FEATURES = ["text_len", "num_words", "num_digits", "ipq", "weight_g", "volume_ml"]


def numeric_feature_columns(c: Column | str = "catalog_content") -> list[Column]:
    """The six numeric text features, named as in :data:`NUMERIC_FEATURES`."""
    return [text_len(c).alias("text_len"), num_words(c).alias("num_words"),
            num_digits(c).alias("num_digits"), pack_quantity(c).alias("ipq"),
            weight_grams(c).alias("weight_g"), volume_ml(c).alias("volume_ml")]


# Tokens for n-grams: runs of two or more letters, numbers or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def tokens(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """Lower-cased tokens in order, with stop words removed."""
    arr = F.regexp_extract_all(F.lower(_text(c)), F.lit(f"({TOKEN})"), F.lit(1))
    if stop_words:
        stops = F.array(*[F.lit(w.lower()) for w in stop_words])
        arr = F.filter(arr, lambda t: ~F.array_contains(stops, t))
    return arr


def ngrams(tok: Column) -> Column:
    """Unigrams followed by bigrams (adjacent tokens joined by one space).

    Bigrams pair the tokens with the same array shifted by one (``zip_with`` pads
    the shorter side with NULL, dropped after), so ``tok`` is evaluated a fixed
    number of times per row rather than once per element.
    """
    pairs = F.zip_with(tok, F.slice(tok, 2, F.size(tok)),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tok, F.filter(pairs, lambda x: x.isNotNull()))
