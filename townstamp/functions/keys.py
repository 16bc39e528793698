"""Name keys used to compare spellings.

Every key is a pure Column expression, so Spark evaluates it inside
whole-stage code generation next to the scan; no Python runs per row.
The keys differ on purpose and must not be merged:

* ``clean_key`` (k1): the stored ``citynamenorm`` of a name.
* ``fold_key`` (k2): k1 with SAINT/MOUNT folded and one township or borough
  suffix dropped; the key of official names.
* ``variant_key`` (k3): statewide spelling comparison that keeps a township
  apart from the bare name (suffixes are abbreviated, not dropped).
* ``loose_key`` (k4): k2 plus HEIGHTS/HGTS to HTS, with all spaces removed.
* ``census_key`` (k5): suffix dropped first, then the prefix folds, spaces
  removed; used on both sides of every census comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that mark a township or borough; one trailing occurrence is dropped.
SUFFIX_PATTERN = " (TOWNSHIP|TWP|BOROUGH|BORO)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(c: Column, search: str, repl: str) -> Column:
    """Plain substring replacement of every occurrence."""
    return F.replace(c, F.lit(search), F.lit(repl))


def _prefix_folds(c: Column) -> Column:
    return _replace(_replace(c, "SAINT ", "ST "), "MOUNT ", "MT ")


def _drop_suffix(c: Column) -> Column:
    return F.regexp_replace(c, SUFFIX_PATTERN, "")


def _no_spaces(c: Column) -> Column:
    return _replace(c, " ", "")


def clean_key(c: Column | str) -> Column:
    """k1: trim spaces, upper-case, keep only A-Z and space, collapse space runs.

    The trim happens before characters are deleted, so ``'123 Elm'`` keeps a
    leading space and ``'123'`` becomes empty; both are kept as they are.
    """
    c = F.upper(F.trim(_col(c)))
    c = F.regexp_replace(c, "[^A-Z ]", "")
    return F.regexp_replace(c, " {2,}", " ")


def fold_key(k1: Column | str) -> Column:
    """k2 of an already cleaned name."""
    return _drop_suffix(_prefix_folds(_col(k1)))


def variant_key(k1: Column | str) -> Column:
    """k3 of an already cleaned name."""
    c = _prefix_folds(_col(k1))
    c = _replace(_replace(c, " TOWNSHIP", " TWP"), " BOROUGH", " BORO")
    return _no_spaces(c)


def loose_key(k1: Column | str) -> Column:
    """k4 of an already cleaned name (or of an official fold key)."""
    c = F.regexp_replace(_prefix_folds(_col(k1)), "(HEIGHTS|HGTS)", "HTS")
    return _no_spaces(_drop_suffix(c))


def census_key(name: Column | str) -> Column:
    """k5 of a raw name: cleaned, suffix dropped, prefixes folded, no spaces."""
    return _no_spaces(_prefix_folds(_drop_suffix(clean_key(name))))


def label(name: Column | str, county: Column | str, state: Column | str) -> Column:
    """Stored label ``Name (County, ST)``; null when any part is null."""
    return F.concat(
        F.initcap(_col(name)), F.lit(" ("), F.initcap(_col(county)), F.lit(", "), _col(state), F.lit(")")
    )


def append_note(notes: Column | str, text: Column) -> Column:
    """Append to a pipe-separated note trail; a null trail is just the text."""
    return F.concat_ws(" | ", _col(notes), text)


def minted_number(code: Column | str) -> Column:
    """Number of an ``L`` + four-digit code, null for any other code."""
    c = _col(code)
    return F.when(c.rlike("^L[0-9]{4}$"), F.substring(c, 2, 4).cast("int"))


def minted_code(number: Column, last: int = 9999) -> Column:
    """``L`` + number padded to four digits; fails the job past ``last``."""
    return F.when(
        number > last, F.raise_error(F.lit(f"minted code sequence exceeds L{last}"))
    ).otherwise(F.concat(F.lit("L"), F.lpad(number.cast("string"), 4, "0")))


# The same keys written as DuckDB SQL expressions over a column ``{x}``, for
# the reference queries that state what a job returns in plain SQL.
K1_SQL = "regexp_replace(regexp_replace(upper(trim({x})), '[^A-Z ]', '', 'g'), ' {{2,}}', ' ', 'g')"
K2_SQL = "regexp_replace(replace(replace({x}, 'SAINT ', 'ST '), 'MOUNT ', 'MT '), ' (TOWNSHIP|TWP|BOROUGH|BORO)$', '')"
K3_SQL = (
    "replace(replace(replace(replace(replace({x}, 'SAINT ', 'ST '), 'MOUNT ', 'MT '),"
    " ' TOWNSHIP', ' TWP'), ' BOROUGH', ' BORO'), ' ', '')"
)
K4_SQL = (
    "replace(regexp_replace(regexp_replace(replace(replace({x}, 'SAINT ', 'ST '), 'MOUNT ', 'MT '),"
    " '(HEIGHTS|HGTS)', 'HTS', 'g'), ' (TOWNSHIP|TWP|BOROUGH|BORO)$', ''), ' ', '')"
)
K5_SQL = (
    "replace(replace(replace(regexp_replace(" + K1_SQL + ", ' (TOWNSHIP|TWP|BOROUGH|BORO)$', ''),"
    " 'SAINT ', 'ST '), 'MOUNT ', 'MT '), ' ', '')"
)

# Spark's initcap: lower-case, then upper-case the first character after each space.
INITCAP_SQL = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')"


def k_sql(template: str, x: str) -> str:
    return template.format(x=x)
