"""Normalise state and district names to their canonical spellings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    create_map,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from zoneload.functions.cells import is_missing

# Map known misspelled or outdated names (in title case) to canonical names. Form placeholders map to None.
STATE_ALIASES = {
    "100000": None,
    "Select": None,
    "Westbengal": "West Bengal",
    "West Bangal": "West Bengal",
    "Orissa": "Odisha",
    "Pondicherry": "Puducherry",
    "Dadra & Nagar Haveli": "Dadra and Nagar Haveli and Daman and Diu",
    "Daman & Diu": "Dadra and Nagar Haveli and Daman and Diu",
    "Jammu & Kashmir": "Jammu and Kashmir",
    "Andaman & Nicobar Islands": "Andaman and Nicobar Islands",
}
DISTRICT_ALIASES = {
    "Namakkal *": "Namakkal",
    "Tuticorin": "Thoothukkudi",
    "Kancheepuram": "Kanchipuram",
    "Viluppuram": "Villupuram",
    "Thiruvallur": "Tiruvallur",
    "The Nilgiris": "Nilgiris",
}
ALIASES = {"state": STATE_ALIASES, "district": DISTRICT_ALIASES}
Aliases = Mapping[str, Mapping[str, str | None]]

# The characters with Unicode's White_Space property.
_WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

_NORMALIZED_NAME_PATTERN = r"^[A-Z][a-z]*+(?:[ .'&-]++[A-Z][a-z]*+)*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(_WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalise each letter that does not follow a letter and lower the rest: ``Janjgir-Champa``.

    ``initcap`` starts words only after a space, so one is put behind every non-letter and taken out again.
    """
    spaced = regexp_replace(text, r"(\P{L})", "$1 ")
    return when(text.rlike(r"^[A-Za-z ]*+\z"), initcap(text)).otherwise(
        regexp_replace(initcap(spaced), r"(\P{L}) ", "$1")
    )


def tidy_name(cell: Column) -> Column:
    """Strip and title-case a place name, returning null if it is missing or blank."""
    stripped = strip(cell)
    return (
        when(is_missing(cell), None)
        .when(cell.rlike(_NORMALIZED_NAME_PATTERN), cell)
        .when(stripped != "", title_case(stripped))
    )


def replace_aliases(name: Column, aliases: Mapping[str, str | None]) -> Column:
    """Replace values that exactly match an alias. Replacements are not applied recursively."""
    replacements = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return when(name.isin(*aliases), replacements[name]).otherwise(name)


def clean_state(cell: Column, aliases: Aliases = ALIASES) -> Column:
    """Normalise a raw state name to its canonical spelling."""
    return replace_aliases(tidy_name(cell), aliases["state"])


def clean_district(cell: Column, aliases: Aliases = ALIASES) -> Column:
    """Normalise a raw district name to its canonical spelling."""
    return replace_aliases(tidy_name(cell), aliases["district"])


def to_match_key(name: Column) -> Column:
    """Reduce a name to lowercase letters and digits for case- and punctuation-insensitive matching."""
    return regexp_replace(lower(name), r"[^\p{L}\p{Nd}]++", "")


def to_safe_folder_name(name: Column) -> Column:
    """Build a readable, filesystem-safe folder name, appending a hash of the full name to avoid collisions."""
    slug = substring(regexp_replace(name, r"[^A-Za-z0-9]++", "_"), 1, 60)
    return concat_ws("-", slug, F.hex(xxhash64(name)))
