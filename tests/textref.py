"""Plain-Python statements of the text feature rules, used as brute-force references."""

import re

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
SUPERSUB = set("²³¹⁰⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉")


def is_ws(ch):
    import unicodedata
    return ch in WS or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def words(t):
    out, cur = [], ""
    for ch in t:
        if is_ws(ch):
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


def n_digits(t):
    import unicodedata
    return sum(1 for ch in t if unicodedata.category(ch) == "Nd" or ch in SUPERSUB)


_S = r"[\t-\r\x1c-\x1f\x85   -     　 ]"
PACK = re.compile(rf"(\d+){_S}*(pcs|pack|x|units?)")
STRICT = re.compile(rf"(\d+){_S}*([pP][cC][sS]?|pack|pcs)")
WEIGHT = re.compile(rf"(\d+(?:\.\d+)?){_S}*(kg|g|oz)")
VOLUME = re.compile(rf"(\d+(?:\.\d+)?){_S}*(ml|l|fl oz)")
LONG_MAX = 2 ** 63 - 1


def _int(s):
    v = int(s)
    return v if v <= LONG_MAX else None


def ipq(t):
    m = PACK.search((t or "").lower())
    return _int(m.group(1)) if m else None


def ipq_strict(t):
    m = STRICT.search(t or "")
    v = _int(m.group(1)) if m else None
    return 1 if v is None else v


def weight(t):
    m = WEIGHT.search((t or "").lower())
    if not m:
        return None
    v = float(m.group(1))
    return v * {"kg": 1000.0, "g": 1.0, "oz": 28.3495}[m.group(2)]


def volume(t):
    m = VOLUME.search((t or "").lower())
    if not m:
        return None
    v = float(m.group(1))
    return v * {"ml": 1.0, "l": 1000.0, "fl oz": 29.5735}[m.group(2)]


TOKEN = re.compile(r"[^\W]{2,}")


def ngram_counts(t, stop=()):
    toks = [w for w in TOKEN.findall((t or "").lower()) if w not in stop]
    terms = toks + [a + " " + b for a, b in zip(toks, toks[1:])]
    out = {}
    for x in terms:
        out[x] = out.get(x, 0) + 1
    return out
