"""Text tokenizing expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: Java's \s covers the ASCII
# ones, \x{85} is NEXT LINE and \p{Z} the space, line and paragraph separators.
WHITE_SPACE_CLASS = r"\s\x{85}\p{Z}"


def words(c: Column | str) -> Column:
    """Array of the maximal runs of non-white-space characters in a text.

    Splitting on white-space runs and dropping the empty pieces at the ends
    gives the same words as matching the runs, at lower cost.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(text, f"[{WHITE_SPACE_CLASS}]+"), lambda w: w != "")


def characters(c: Column | str) -> Column:
    """Array of the code points of a text, each as a one-character string.

    Spark splits on an empty pattern by UTF-8 character, so a character
    outside the Basic Multilingual Plane stays whole.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(text, ""), lambda ch: ch != "")


def sorted_characters(c: Column | str) -> Column:
    """The code points of a text sorted ascending and joined back together."""
    return F.array_join(F.array_sort(characters(c)), "")
