"""Title extraction from names formatted as ``Surname, Honorific. Given``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each known honorific to its normalized title.
TITLES = {
    "Mrs": "Mrs",
    "Lady": "Mrs",
    "Mme": "Mrs",
    "Ms": "Ms",
    "Miss": "Miss",
    "Mlle": "Miss",
    "Master": "Master",
    "Rev": "Rev",
    "Don": "Mr",
    "Sir": "Sir",
    "Dr": "Dr",
    "Col": "Col",
    "Capt": "Col",
    "Major": "Col",
}

# The lookahead rejects multiline names.
_BEFORE_LAST_DOT = r"\A(?=.*+\z)(.*)\."
_AFTER_LAST_COMMA = r"\A.*, ([^.]*+)"


def honorific(name: Column) -> Column:
    """Extract the text between the last ``", "`` with a later dot and the next dot, else null."""
    # A single pattern would scan for a dot after every comma, taking quadratic time.
    prefix = F.get(F.regexp_extract_all(name, F.lit(_BEFORE_LAST_DOT), 1), 0)
    return F.get(F.regexp_extract_all(prefix, F.lit(_AFTER_LAST_COMMA), 1), 0)


def title(honorific: Column, sex: Column, titles: Mapping[str, str] = TITLES) -> Column:
    """Map an honorific to its title, defaulting to Mr or Mrs by sex if unknown and Mr if null."""
    title_map = F.map_from_arrays(F.lit(list(titles)), F.lit(list(titles.values())))
    fallback = F.when(honorific.isNull() | (sex == "male"), "Mr").otherwise("Mrs")
    return F.coalesce(F.try_element_at(title_map, honorific), fallback)


def classify_title_rule(
    honorific: Column, titles: Mapping[str, str] = TITLES
) -> Column:
    """Return which of the three rules in :func:`title` applies."""
    return (
        F.when(honorific.isNull(), "no_match")
        .when(honorific.isin(*titles), "dictionary")
        .otherwise("sex_fallback")
    )
