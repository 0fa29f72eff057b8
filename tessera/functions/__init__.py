"""Column expressions: cleaning, banding, parsing, text and map helpers."""

from tessera.functions.cleaning import (
    EMAIL_PATTERN,
    band,
    batch_stamp,
    full_match,
    rate_by_rules,
    standardize_name,
    strict_int,
)
from tessera.functions.maps import map_from_lists, merge_defaults, positions_map, without_key
from tessera.functions.text import characters, sorted_characters, words

__all__ = [
    "EMAIL_PATTERN",
    "band",
    "batch_stamp",
    "characters",
    "full_match",
    "map_from_lists",
    "merge_defaults",
    "positions_map",
    "rate_by_rules",
    "sorted_characters",
    "standardize_name",
    "strict_int",
    "without_key",
    "words",
]
