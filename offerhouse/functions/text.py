"""Cleaning and repair of codes, names and labels."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from offerhouse.functions import ColumnOrName, column

# Windows-1252 characters in the Latin-1 control range, and the corresponding control codes.
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_LATIN_1_EQUIVALENTS = _CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")

# Maps each accented Latin letter to its base letter under NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}


def pad_code(code: ColumnOrName, width: int = 5) -> Column:
    """Restore leading zeros. Longer values are truncated to ``width``."""
    return lpad(code, width, "0")


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces."""
    return trim(regexp_replace(text, " {2,}", " "))


def normalize_name(text: ColumnOrName) -> Column:
    """Normalize a name or title for matching: lowercase and collapse spaces; null if empty."""
    return nullif(lower(collapse_spaces(text)), lit(""))


def strip_accents(text: ColumnOrName) -> Column:
    unaccented = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def repair_encoding(text: ColumnOrName) -> Column:
    """Repair one layer of mojibake (UTF-8 decoded as Windows-1252); null if there is none."""
    text = column(text)
    is_cp1252 = text.rlike(rf"^[\x00-\x7F\xA0-\xFF{_CP1252_EXTRA_CHARS}]*\z")
    as_bytes = encode(
        translate(text, _CP1252_EXTRA_CHARS, _LATIN_1_EQUIVALENTS), "ISO-8859-1"
    )
    return when(
        is_cp1252 & text.rlike(r"[^\x00-\x7F]"),
        try_validate_utf8(as_bytes.cast("string")),
    )
