"""Cleaning vocabularies and the column functions that apply them.

All matching happens after trimming; sex, rating and verified values are also lower-cased,
category names are matched case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes: spellings of male -> "1", female -> "2"; everything else (including "other") -> "3".
SEX_CODES = {"1": "1", "m": "1", "male": "1", "2": "2", "f": "2", "female": "2"}
SEX_OTHER = "3"

# Star-rating spellings: for n = 1..5 the English word, the digit, "n stars" ("1 star" for one),
# "n*" and n asterisks. Built from this rule; anything else is invalid.
RATING_WORDS = ("one", "two", "three", "four", "five")


def rating_spellings() -> dict[str, int]:
    out: dict[str, int] = {}
    for n, word in enumerate(RATING_WORDS, start=1):
        out[word] = n
        out[str(n)] = n
        out[f"{n} star" if n == 1 else f"{n} stars"] = n
        out[f"{n}*"] = n
        out["*" * n] = n
    return out


# Verified-purchase spellings (lower case). Anything not in the true list is false.
VERIFIED_TRUE = ("yes", "y", "true", "t", "1", "verified", "purchased", "confirmed")
VERIFIED_FALSE = ("no", "n", "false", "f", "0", "not verified", "unverified", "not purchased")

# Category names kept as they are (case-sensitive); any other name becomes "Other".
ALLOWED_CATEGORIES = (
    "Apparel", "Automotive", "Baby", "Beauty", "Books", "Camera", "Digital_Ebook_Purchase", "Electronics",
    "Furniture", "Grocery", "Health & Personal Care", "Major Appliances", "Mobile_Apps", "Mobile_Electronics",
    "Musical Instruments", "Office Products", "Other", "Outdoors", "Personal_Care_Appliances", "Pet Products",
    "Shoes", "Sports", "Tools", "Toys", "Video Games", "Watches", "Wireless",
)
CATEGORY_FALLBACK = "Other"


def synonym_map(col: Column, mapping: dict, default=None, lower: bool = True) -> Column:
    """Map a column through a literal dictionary; unknown values (and NULL) give `default`.

    The dictionary becomes one literal map, so the lookup stays a JVM expression inside codegen.
    """
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key = F.lower(col) if lower else col
    looked = F.try_element_at(m, key)
    return looked if default is None else F.coalesce(looked, F.lit(default))


def sex_code(col: Column) -> Column:
    return synonym_map(col, SEX_CODES, SEX_OTHER)


def star_rating(col: Column) -> Column:
    """Star rating 1..5 as INT, NULL when the spelling is not in the vocabulary."""
    return synonym_map(col, rating_spellings())


def verified_flag(col: Column) -> Column:
    """True for the verified spellings, false for everything else (NULL included)."""
    return F.coalesce(F.lower(col).isin(*VERIFIED_TRUE), F.lit(False))


def category_name(col: Column) -> Column:
    return F.when(col.isin(*ALLOWED_CATEGORIES), col).otherwise(F.lit(CATEGORY_FALLBACK))


def space_trim(col: Column) -> Column:
    """Trim leading and trailing U+0020 only; tabs and line breaks stay."""
    return F.trim(col)
