"""Text normalisation, impurity, cleaning and tokenisation.

Everything is a native Spark expression except Unicode normal forms (NFC,
NFKD), which Spark SQL does not provide; those run in one Arrow UDF per pass.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bullet glyphs replaced by '-' at the start of a text or a line:
# U+2022 U+2023 U+2043 U+25CF U+25E6 U+25AA U+204C U+204D.
BULLETS = "\u2022\u2023\u2043\u25CF\u25E6\u25AA\u204C\u204D"
# Curly single quotes and prime -> "'": U+2018 U+2019 U+201A U+201B U+2032.
SINGLE_QUOTES = "\u2018\u2019\u201A\u201B\u2032"
# Curly double quotes and double prime -> '"': U+201C U+201D U+201E U+201F U+2033.
DOUBLE_QUOTES = "\u201C\u201D\u201E\u201F\u2033"
# Zero-width characters dropped: U+200B U+200C U+200D U+2060 U+FEFF.
ZERO_WIDTH = "\u200B\u200C\u200D\u2060\uFEFF"
# Characters counted as impure: ^ ~ & # < > { } [ ] \
IMPURE_CLASS = r"[\^~&#<>{}\[\]\\]"
# Cleaning patterns, applied in this order after line feeds become blanks.
IBID_REFERENCE = r"(?d)(\[|\()ibid\..*?(\]|\))"
BRACKETED_DIGITS = r"(?d)\[.*?\p{Nd}+.*?\]"
# Texts that a task holds as Python strings at a time.
TEXTS_AT_ONCE = 64
BEYOND_ASCII = re.compile(r"[^\x00-\x7F]+")
# A token: a maximal run of Unicode letters or '_'.
TOKEN_PATTERN = r"([\p{L}_]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- Unicode forms (the one Python step) -------------------------------------

def _nfc_then_strip_accents(value: str) -> str:
    composed = unicodedata.normalize("NFC", value)
    decomposed = unicodedata.normalize("NFKD", composed)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _strip_accents(value: str) -> str:
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _each(texts: pa.Array, fold: Callable[[str], str]) -> pa.Array:
    """``fold`` of every text. Few of them are Python strings at a time, which
    can take several times the memory of the Arrow array. ASCII characters stay
    as they are, so only the runs between them are folded."""
    # Arrow would keep what earlier batches took.
    pa.default_memory_pool().release_unused()
    pieces = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
    return pa.concat_arrays([pa.array([], pa.string())] + [pa.array([None if v is None else v if v.isascii() else BEYOND_ASCII.sub(lambda run: fold(run[0]), v) for v in piece], pa.string())
                                                           for piece in pieces])


@F.arrow_udf(StringType())
def unicode_fold(texts: pa.Array) -> pa.Array:
    """NFC, then NFKD with combining marks removed ('é' -> 'e')."""
    return _each(texts, _nfc_then_strip_accents)


@F.arrow_udf(StringType())
def strip_accents(texts: pa.Array) -> pa.Array:
    """NFKD with combining marks removed."""
    return _each(texts, _strip_accents)


# --- normalisation steps -----------------------------------------------------

def normalize_bullets(c) -> Column:
    """A bullet glyph at text start or right after a line break becomes '-'."""
    return F.regexp_replace(_col(c), f"(^|[\\r\\n\\x0B])[{BULLETS}]", "$1-")


def normalize_hyphenated_words(c) -> Column:
    """'inter-  national' -> 'international' (two or more letters each side)."""
    return F.regexp_replace(_col(c), r"(?U)(\p{L}{2,})-\s+(\p{L}{2,})", "$1$2")


def normalize_quotes(c) -> Column:
    return F.translate(_col(c), SINGLE_QUOTES + DOUBLE_QUOTES, "'" * len(SINGLE_QUOTES) + '"' * len(DOUBLE_QUOTES))


def normalize_whitespace(c) -> Column:
    """Drop zero-width characters; line-break runs (CRLF, LF, VT) -> one LF;
    other white-space runs -> one blank; trim outer white space."""
    c = F.regexp_replace(_col(c), f"[{ZERO_WIDTH}]", "")
    c = F.regexp_replace(F.replace(c, F.lit("\r\n"), F.lit("\n")), r"[\n\x0B]+", "\n")
    c = F.regexp_replace(c, r"(?U)[^\S\n]+", " ")
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_text(c) -> Column:
    """Bullets, hyphenated words, quotes, white space, NFC, accents; in order."""
    c = normalize_whitespace(normalize_quotes(normalize_hyphenated_words(normalize_bullets(c))))
    return unicode_fold(c)


# --- impurity and cleaning ---------------------------------------------------

def impurity(c, min_len: int = 10) -> Column:
    """Share of impure characters in the text; 0.0 for NULL or short text."""
    c = _col(c)
    share = F.regexp_count(c, F.lit(IMPURE_CLASS)) / F.length(c)
    return F.when(c.isNull() | (F.length(c) < min_len), F.lit(0.0)).otherwise(share.cast("double"))


def clean_text(c, min_len: int = 10) -> Column:
    """LF -> blank, then drop ibid references and bracketed references holding a
    digit. NULL or short text is returned unchanged."""
    c = _col(c)
    cleaned = F.regexp_replace(F.regexp_replace(F.replace(c, F.lit("\n"), F.lit(" ")), IBID_REFERENCE, ""),
                               BRACKETED_DIGITS, "")
    return F.when(c.isNull() | (F.length(c) < min_len), c).otherwise(cleaned)


# --- tokens ------------------------------------------------------------------

def word_tokens(c) -> Column:
    """Maximal runs of letters or '_' of the lower-cased text, in order.
    NULL text gives an empty array."""
    c = _col(c)
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), F.lit(1)), F.array().cast("array<string>"))


def plain_tokens(c, min_len: int = 2, max_len: int = 15) -> Column:
    """Accent-stripped, lower-cased letter/'_' runs of min_len..max_len code
    points, in text order with repeats (the topic-model tokenizer)."""
    tokens = word_tokens(strip_accents(_col(c)))
    return F.filter(tokens, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def whitespace_tokens(c) -> Column:
    """Trim outer white space and split on runs of white space; an empty or
    all-blank line gives an empty array."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))
