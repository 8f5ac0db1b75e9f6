"""Column expressions for cleaning the raw agricultural and weather sources.

Everything here builds a JVM-side ``Column``; nothing calls back into Python
per row, so these expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as the crop reports write it: optional sign, digits,
# optional decimal part.  Anything else ('-', '...', 'X', '') is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# A number after decimal-comma conversion in the weather files, which also
# write a leading point (',8' is 0.8) and may use an exponent.
LOOSE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters Python's str.strip() treats as whitespace.
_WS = "\\s\\u001c-\\u001f\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Brazilian states (UF) by macro-region.
STATES_BY_REGION = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}

# Region abbreviations used by the soil-carbon file.
REGION_CODES = {
    "N": "Norte",
    "NE": "Nordeste",
    "SE": "Sudeste",
    "S": "Sul",
    "CO": "Centro-Oeste",
}

# States in the analysis scope (Centre-West and South).
SCOPE_UFS = ("DF", "GO", "MT", "MS", "PR", "SC", "RS")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c) -> Column:
    """Drop a UTF-8 byte-order mark at the start of a line."""
    return F.regexp_replace(_col(c), "^\ufeff", "")


def strip_ws(c) -> Column:
    """Trim leading and trailing whitespace, tabs and non-breaking spaces included."""
    return F.regexp_replace(_col(c), f"^[{_WS}]+|[{_WS}]+$", "")


def unquote(c) -> Column:
    """Remove one pair of surrounding double quotes and undo doubled quotes."""
    c = _col(c)
    return F.when(
        c.rlike('^".*"$'),
        F.regexp_replace(F.substring(c, F.lit(2), F.length(c) - 2), '""', '"'),
    ).otherwise(c)


def split_outside_quotes(c, sep: str = ";") -> Column:
    """Split a delimited line on separators that lie outside double quotes."""
    return F.split(_col(c), f'{sep}(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)


def is_number(c, pattern: str = NUMBER_PATTERN) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(strip_ws(c).rlike(pattern), F.lit(False))


def to_number(c, pattern: str = NUMBER_PATTERN) -> Column:
    """The trimmed text as a double, NULL for any non-number (never zero)."""
    t = strip_ws(c)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def parse_decimal_br(c, floor: float | None = -9990.0) -> Column:
    """Decimal-comma text to double; non-numbers and values at or below ``floor`` are NULL."""
    t = F.regexp_replace(strip_ws(c), ",", ".")
    v = F.when(t.rlike(LOOSE_NUMBER_PATTERN), t.try_cast("double"))
    if floor is not None:
        v = F.when(v > F.lit(floor), v)
    return v


def split_name_uf(c) -> Column:
    """'Name (UF)' to struct(municipio, uf); without the suffix uf is NULL."""
    t = strip_ws(c)
    pattern = r"^(.*?)\s*\(([A-Z]{2})\)$"
    has_uf = t.rlike(pattern)
    return F.struct(
        F.when(has_uf, strip_ws(F.regexp_extract(t, pattern, 1))).otherwise(t).alias("municipio"),
        F.when(has_uf, F.regexp_extract(t, pattern, 2)).alias("uf"),
    )


@lru_cache(maxsize=1)
def _state_region_map() -> tuple:
    pairs = []
    for region, ufs in STATES_BY_REGION.items():
        for uf in ufs:
            pairs.append((uf, region))
    return tuple(sorted(pairs))


def region_from_uf(c) -> Column:
    """State abbreviation to macro-region name; unknown states give NULL."""
    mapping = F.create_map(*[F.lit(x) for pair in _state_region_map() for x in pair])
    return F.try_element_at(mapping, strip_ws(c))


def region_from_code(c) -> Column:
    """Region abbreviation (N, NE, SE, S, CO) to its name; other values kept trimmed."""
    t = strip_ws(c)
    mapping = F.create_map(*[F.lit(x) for pair in sorted(REGION_CODES.items()) for x in pair])
    return F.coalesce(F.try_element_at(mapping, t), t)


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """Every character that NFKD and the removal of combining marks changes.

    Folds to one character form a ``translate`` table; the rest, such as ligatures, are listed with what
    they become.  Hangul syllables and characters that fold to nothing are left out.
    """
    src, dst, multi = [], [], {}
    for cp in range(0xA0, sys.maxunicode + 1):
        if 0xAC00 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
        elif len(base) > 1:
            multi[ch] = base
    return "".join(src), "".join(dst), multi


# Anything but ASCII, accented Latin letters and combining marks.
_UNUSUAL = "[^\\x00-\\x7F\\u00C0-\\u00FF\\u0300-\\u036F]"
_ACCENTED = "".join(chr(c) for c in range(0xC0, 0x100))


def fold_accents(c) -> Column:
    """Text after NFKD with combining marks removed."""
    src, dst, multi = _fold_table()
    text = _col(c)
    # One text that Spark turns into a map once, as planning thousands of single entries takes seconds.
    longer = F.str_to_map(F.lit("\x01".join(f"{ch}\x02{base}" for ch, base in multi.items())), F.lit("\x01"), F.lit("\x02"))
    spelt = F.array_join(F.transform(F.split(text, ""), lambda ch: F.coalesce(F.try_element_at(longer, ch), ch)), "")
    few = [src.find(ch) for ch in _ACCENTED if ch in src]
    common = F.translate(text, "".join(src[i] for i in few), "".join(dst[i] for i in few))
    # Few texts hold other characters, so only those are taken apart.
    folded = F.when(text.rlike(_UNUSUAL), F.translate(spelt, src, dst)).otherwise(common)
    return F.regexp_replace(folded, r"\p{M}+", "")


def slugify(c) -> Column:
    """Accent-folded, lower-cased text with runs outside a-z0-9 turned into '_'."""
    s = F.lower(fold_accents(c))
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def encode_flag(c) -> Column:
    """'sim' -> 1, 'nao' -> 0, anything else -> NULL."""
    c = _col(c)
    return F.when(c == "sim", F.lit(1)).when(c == "nao", F.lit(0)).otherwise(F.lit(None).cast("int"))


def parse_date(c) -> Column:
    """A real calendar date written YYYY-MM-DD or DD/MM/YYYY; anything else is NULL."""
    t = strip_ws(c)
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    br = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def classify_change(pct, band: float = 1.0) -> Column:
    """Change class of a percent change: aumento, reducao, estavel (±band inclusive) or nao_calculavel."""
    p = _col(pct)
    return (F.when(p.isNull(), F.lit("nao_calculavel"))
            .when(p > band, F.lit("aumento"))
            .when(p < -band, F.lit("reducao"))
            .otherwise(F.lit("estavel")))
