"""Native column expressions that clean the identity fields of patient registers.

Every function takes and returns a ``Column`` and compiles to built-in Spark expressions, so cleaning stays
inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space (tab, no-break space, ...), not only ASCII spaces.
_WHITE_SPACE = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """NULL becomes ''; white space is trimmed at both ends and each inner run becomes one space."""
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _WHITE_SPACE, " ")
    return F.trim(collapsed)


def strip_white(c) -> Column:
    """Remove leading and trailing Unicode white space, keeping NULL as NULL."""
    return F.regexp_replace(_col(c), r"^(?U)\s+|(?U)\s+$", "")


# --- accent folding ---------------------------------------------------------------------------------------
# Spark has no Unicode normalisation function, so the compatibility decomposition (NFKD) is precomputed from
# the Python ``unicodedata`` tables: each character whose decomposition keeps ASCII letters or digits maps to
# them. Characters without any ASCII part simply disappear in the final [a-z0-9] filter.

def _fold_char(ch: str) -> str:
    ascii_part = "".join(x for x in unicodedata.normalize("NFKD", ch) if ord(x) < 128)
    return re.sub("[^a-z0-9]", "", ascii_part.lower())


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Characters that fold to one letter or digit, what they fold to, and those that fold to several."""
    src, dst, expansions = [], [], {}
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Cs":
            continue
        folded = _fold_char(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif folded:
            expansions[ch] = folded
    return "".join(src), "".join(dst), expansions


def fold_name_key(c) -> Column:
    """Comparison key of a name: accents removed (NFKD), lower-case, only a-z and 0-9 kept, word order kept.

    NULL gives ''. 'Jean DUPONT' -> 'jeandupont', 'Hélène' -> 'helene', 'J. Ravo' -> 'jravo', '㎏' -> 'kg'.
    """
    src, dst, expansions = _fold_tables()
    value = F.coalesce(_col(c), F.lit(""))
    several = F.map_from_arrays(*(F.split(F.lit(",".join(side)), ",") for side in (expansions, expansions.values())))
    letters = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    expanded = F.array_join(F.transform(letters, lambda ch: F.coalesce(F.element_at(several, ch), ch)), "")
    # Most names are ASCII, one byte for each character, and need no table.
    plain = F.octet_length(value) == F.length(value)
    return F.regexp_replace(F.lower(F.when(plain, value).otherwise(F.translate(expanded, src, dst))), "[^a-z0-9]+", "")


def digits_only(c) -> Column:
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def clean_national_id(c) -> Column:
    """Digits only; kept when there are 6 to 12 of them, otherwise ''. NULL gives ''."""
    d = digits_only(c)
    return F.when(F.length(d).between(6, 12), d).otherwise(F.lit(""))


def clean_phone(c) -> Column:
    """Digits only; a number starting with the country code 261 and at least 11 digits long becomes
    '0' + its last 9 digits. NULL gives ''."""
    d = digits_only(c)
    national = F.concat(F.lit("0"), F.substring(d, -9, 9))
    return F.when(d.startswith("261") & (F.length(d) >= 11), national).otherwise(d)


# Sex codes accepted by the identity matcher, upper-cased.
MALE_CODES = ["M", "H", "HOMME", "MALE", "MASCULIN"]
FEMALE_CODES = ["F", "FEMME", "FEMALE", "FEMININ"]


def gender_code(c) -> Column:
    """'M', 'F' or '' for identity matching; the value is cleaned and upper-cased first."""
    g = F.upper(clean_text(c))
    return F.when(g.isin(MALE_CODES), F.lit("M")).when(g.isin(FEMALE_CODES), F.lit("F")).otherwise(F.lit(""))


# Sex codes of the lake's Patient entity, lower-cased.
FHIR_MALE_CODES = ["m", "h", "homme", "male"]
FHIR_FEMALE_CODES = ["f", "femme", "female"]


def gender_fhir(c) -> Column:
    """'male' / 'female' for the lake; other values are kept trimmed and lower-cased; NULL stays NULL."""
    g = F.lower(F.trim(_col(c)))
    return F.when(g.isin(FHIR_MALE_CODES), F.lit("male")).when(g.isin(FHIR_FEMALE_CODES), F.lit("female")).otherwise(g)


# Forms tried in order by parse_mixed_dates; the first giving a real calendar date wins.
MIXED_DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy"]

# The shapes of those forms, with an optional time of day; other text is no date.
_DATE_SHAPE = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}-\d{1,2}-\d{4})( +\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def parse_mixed_dates(c) -> Column:
    """Parse a text date written in any of several forms; anything else (junk, impossible dates) is NULL.

    The value is trimmed and a trailing time of day after a space is ignored.
    """
    whole = strip_white(_col(c))
    s = F.when(whole.rlike(_DATE_SHAPE), F.substring_index(whole, " ", 1))
    return F.coalesce(*[F.try_to_date(s, fmt) for fmt in MIXED_DATE_FORMATS])


def split_name(c, strip_dots: bool = False) -> tuple[Column, Column]:
    """(first word, remainder) of a cleaned full name; with no space the remainder is ''.

    With ``strip_dots`` every '.' is deleted before cleaning, so 'J. Ravo' gives ('J', 'Ravo').
    """
    v = _col(c)
    if strip_dots:
        v = F.regexp_replace(v, r"\.", "")
    v = clean_text(v)
    pos = F.instr(v, " ")
    first = F.when(pos > 0, F.substring_index(v, " ", 1)).otherwise(v)
    last = F.when(pos > 0, v.substr(pos + 1, F.length(v))).otherwise(F.lit(""))
    return first, last
