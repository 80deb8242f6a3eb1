"""Text expressions: title case as Python's ``str.title`` defines it, and place-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "cased" character is a lowercase, uppercase or titlecase letter (Unicode properties).
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# pandas reads these field values as missing; the feeds treat them as null too.
NULL_TOKENS = [
    "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c) -> Column:
    """Title-case text word by word, where any uncased character ends a word.

    Each maximal run of cased letters gets its first letter title-cased and the rest
    lower-cased; digits, apostrophes, hyphens, blanks and all other characters are kept
    and end the run ("GUINÉ-BISSAU" -> "Guiné-Bissau", "d'oeste" -> "D'Oeste",
    "KM 47A" -> "Km 47A"). Letters use full Unicode case mappings (an initial "ß" becomes
    "Ss"). Null stays null.

    ``initcap`` starts words only after a blank, so a blank is inserted after every
    uncased character, ``initcap`` is applied, and the inserted blanks are removed again.
    Everything stays inside generated JVM code.
    """
    spaced = F.regexp_replace(_col(c), f"([^{CASED}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), f"([^{CASED}]) ", "$1")


def null_tokens(c) -> Column:
    """Null out empty fields and the missing-value tokens of the feed dialect."""
    col = _col(c)
    return F.when((col != "") & ~col.isin(NULL_TOKENS), col)


def city_key(c) -> Column:
    """City as compared across feeds: surrounding blanks trimmed, then title-cased."""
    return title_case(F.trim(_col(c)))


def state_key(c) -> Column:
    """State (UF) as compared across feeds: surrounding blanks trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def digest(columns: list[str]) -> Column:
    """32 bytes that stand for the values of a row's columns; nulls are equal, and differ from empty text."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
