"""Features of addresses such as ``800 Block of ELM ST`` and ``OAK ST / ELM ST``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_PATTERN = r"[0-9] Block of (.+)"
# Anchored to line starts, which keeps the search linear on long addresses.
_INTERSECTION_PATTERN = r"(?m)^(.+) / (.+)"


def address_type(address: Column) -> Column:
    """Return ``Intersection`` if the address contains a slash, else ``Street``; nulls propagate."""
    return F.when(address.contains("/"), "Intersection").when(
        address.isNotNull(), "Street"
    )


def street(address: Column) -> Column:
    """Extract the street from a block or intersection, falling back to the full address.

    Intersections use the street that sorts first, so ``A / B`` and ``B / A`` give the same result.
    """

    def extract_group(pattern: str, group: int) -> Column:
        return F.get(F.regexp_extract_all(address, F.lit(pattern), group), 0)

    return F.coalesce(
        F.when(address.contains(" Block of "), extract_group(_BLOCK_PATTERN, 1)),
        F.least(
            extract_group(_INTERSECTION_PATTERN, 1),
            extract_group(_INTERSECTION_PATTERN, 2),
        ),
        address,
    )
