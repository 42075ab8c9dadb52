"""Scalar text functions for codes, names, periods and counts.

All are native Column expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space at the edges of a text field: the same
# set Python's str.strip() removes (ASCII controls 09-0D, the separators 1C-1F,
# the space, NEL, no-break space and the Unicode spaces and separators).
EDGE_SPACE = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_SPACE_PATTERN = f"^{EDGE_SPACE}+|{EDGE_SPACE}+$"
# The same characters as a plain string, for btrim.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Fields of the candidate natural key, in key order.
CANDIDATE_KEY_FIELDS = ("nom", "prenom", "sexe", "nuance", "liste", "nom_tete_liste", "binome")

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A quarter written YYYY-Tq, checked after stripping the edges.
PERIOD_PATTERN = r"^[0-9]{4}-T[0-9]$"

# A whole number as the warehouse accepts it in an election id.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int) -> Column:
    """Left-pad a code with zeros to ``width`` characters; never shortens, keeps NULL.

    ``lpad`` alone would cut ``971`` to ``97``, so longer values pass unchanged.
    """
    s = _col(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def pad_literal(value: str, width: int) -> str:
    """The same padding for a Python value, folded into a literal before planning."""
    return value if len(value) >= width else value.rjust(width, "0")


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def normalize_text(c: str | Column) -> Column:
    """'' for NULL, else the text stripped at both edges and lower-cased; accents stay."""
    return F.lower(strip_edges(F.coalesce(_col(c), F.lit(""))))


def natural_key(columns: Sequence[str], available: Sequence[str] | None = None) -> Column:
    """Normalized fields joined by '|', always one slot per field.

    A field missing from the frame counts as empty, so the key keeps its shape.
    """
    parts = []
    for name in columns:
        if available is not None and name not in available:
            parts.append(F.lit(""))
        else:
            parts.append(normalize_text(name))
    return F.concat_ws("|", *parts)


def candidate_key(available: Sequence[str] | None = None) -> Column:
    """The candidate natural key over nom, prenom, sexe, nuance, liste, nom_tete_liste, binome."""
    return natural_key(CANDIDATE_KEY_FIELDS, available)


def is_valid_period(c: str | Column) -> Column:
    """True when the stripped text is a YYYY-Tq quarter (NULL is not valid)."""
    return F.coalesce(strip_edges(_col(c)).rlike(PERIOD_PATTERN), F.lit(False))


def parse_period(c: str | Column) -> tuple[Column, Column]:
    """Year and quarter of a YYYY-Tq period; any other text fails the job."""
    stripped = strip_edges(_col(c))
    valid = is_valid_period(c)
    failure = F.raise_error(F.concat(F.lit("unparsable period: "), F.coalesce(_col(c), F.lit("NULL"))))
    year = F.when(valid, F.substring(stripped, 1, 4).cast("int")).otherwise(failure)
    quarter = F.when(valid, F.substring(stripped, 7, 1).cast("int")).otherwise(failure)
    return year, quarter


def strict_int(c: str | Column, what: str) -> Column:
    """Integer value that must be present and well formed, else the job fails."""
    value = _col(c).try_cast("int")
    return F.when(value.isNull(), F.raise_error(F.lit(f"missing or malformed {what}"))).otherwise(value)


def _strict_int_or_null(part: Column, what: str, source: Column) -> Column:
    trimmed = F.trim(part)
    return (
        F.when(trimmed == "", F.lit(None).cast("int"))
        .when(trimmed.rlike(INTEGER_PATTERN), trimmed.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what} in election id: "), source)))
    )


def parse_election_id(c: str | Column) -> tuple[Column, Column, Column]:
    """Year, type and round of an id such as ``2022_legi_t1``.

    Year is the first four characters and round the third '_' field without its
    't' letters; either is NULL when empty and fails the job when not a number.
    The type is the second field, '' when absent.
    """
    s = _col(c)
    year = _strict_int_or_null(F.substring(s, 1, 4), "year", s)
    kind = F.split_part(s, F.lit("_"), F.lit(2))
    round_ = _strict_int_or_null(F.replace(F.split_part(s, F.lit("_"), F.lit(3)), F.lit("t"), F.lit("")), "round", s)
    return year, kind, round_


def is_plain_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL and other text are not."""
    return F.coalesce(_col(c).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))


def lenient_int(c: str | Column) -> Column:
    """Count parsed from text, truncated toward zero; anything unparsable becomes 0.

    Casting '12.9' straight to bigint gives NULL, so the value goes through double;
    the pattern keeps out text that double parsing would accept, such as 'NaN'.
    """
    s = _col(c)
    parsed = s.try_cast("double").try_cast("bigint")
    return F.coalesce(F.when(is_plain_number(s), parsed), F.lit(0).cast("bigint"))
