"""Activity categories of places, keyed by the first three digits of NAICS.

The taxonomy is a literal map evaluated inside the JVM, so classifying a row
costs one hash lookup and never leaves whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default taxonomy: category -> three-digit NAICS prefixes.
DEFAULT_TAXONOMY: dict[str, tuple[str, ...]] = {
    "Maintenance": ("445", "449", "455", "458", "459", "811", "812", "813"),
    "Health": ("456", "621", "622", "623", "624"),
    "Education": ("611",),
    "Recreation": ("711", "712", "713"),
    "Dining": ("722",),
}

# Legacy taxonomy: the original pipeline misspelt the label of prefix 449, so
# the category filter discarded it.  Reproduces the historical numbers.
LEGACY_TAXONOMY: dict[str, tuple[str, ...]] = {
    "Maintenance": ("445", "455", "458", "459", "811", "812", "813"),
    "Health": ("456", "621", "622", "623", "624"),
    "Education": ("611",),
    "Recreation": ("711", "712", "713"),
    "Dining": ("722",),
}

# Output order of category columns in wide tables.
CATEGORIES: tuple[str, ...] = ("Dining", "Education", "Health", "Maintenance", "Recreation")

# Everyday services, by three-digit industry prefix.
SERVICES = {
    "Grocery": ("445",),
    "Pharmacy": ("456",),
    "Bank": ("522",),
    "School": ("611",),
    "Doctor": ("621",),
    "Hospital": ("622",),
}


def categories_of(taxonomy: dict[str, tuple[str, ...]]) -> list[str]:
    """Categories a taxonomy can produce, in alphabetical order."""
    return sorted(taxonomy)


def naics_prefix(naics: Column | str) -> Column:
    """First three characters of an industry code, kept as text."""
    col = F.col(naics) if isinstance(naics, str) else naics
    return F.substring(col, 1, 3)


def category_of(
    naics: Column | str, taxonomy: dict[str, tuple[str, ...]] = DEFAULT_TAXONOMY
) -> Column:
    """Category of an industry code, or null when its prefix is unmapped."""
    pairs = []
    for category in sorted(taxonomy):
        for prefix in taxonomy[category]:
            pairs.extend([F.lit(prefix), F.lit(category)])
    lookup = F.create_map(*pairs)
    return F.try_element_at(lookup, naics_prefix(naics))
