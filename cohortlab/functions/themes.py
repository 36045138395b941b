"""Tissue themes of feature names.

A feature name mentions tissue compartments; its theme is that of the pattern
whose first match starts earliest in the name (equal starts go to the pattern
listed first), or ``Other`` when none matches.  Matching is case-sensitive
substring search, evaluated as built-in string functions inside the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compartment patterns of the study's lower-case feature names and their
# themes, in priority order for equal match positions.
DEFAULT_THEMES: tuple[tuple[str, str], ...] = (
    ("epithelial", "Epithelium"),
    ("stroma", "Stroma"),
    ("tils", "TILs"),
    ("junk", "Necrosis"),
    ("ripleysk", "Interactions"),
)


def theme_of(name: Column, themes: Sequence[tuple[str, str]] = DEFAULT_THEMES,
             default: str = "Other") -> Column:
    """Theme whose pattern matches earliest in ``name``; ``default`` when none does."""
    hits = [F.struct(F.instr(name, pattern).alias("pos"), F.lit(i).alias("order"),
                     F.lit(theme).alias("theme"))
            for i, (pattern, theme) in enumerate(themes)]
    found = F.filter(F.array(*hits), lambda h: h["pos"] > 0)
    return F.coalesce(F.array_min(found)["theme"], F.lit(default))
