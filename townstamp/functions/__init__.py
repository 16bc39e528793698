"""Column expressions shared by every job (name keys, labels, code helpers)."""

from townstamp.functions.keys import (
    append_note,
    census_key,
    clean_key,
    fold_key,
    label,
    loose_key,
    minted_code,
    minted_number,
    variant_key,
)

__all__ = [
    "append_note",
    "census_key",
    "clean_key",
    "fold_key",
    "label",
    "loose_key",
    "minted_code",
    "minted_number",
    "variant_key",
]
