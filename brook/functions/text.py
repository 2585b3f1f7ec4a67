"""Text column expressions: decoding, splitting, normalizing, number guards.

All are JVM expressions, so they stay inside whole-stage code generation
(``try_reflect`` aside, which still runs in the JVM).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then ASCII digits: the only text accepted as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Unicode white space (Java's White_Space property) at either end.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normalization (full-width letters become ASCII, and so on).

    Calls ICU, which ships with Spark, through ``try_reflect``; null stays null.
    """
    return F.call_function(
        "try_reflect",
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        _col(c),
        F.lit(True),
    )


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and newlines too) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_label(c: Column | str) -> Column:
    """Canonical form of a categorical label: NFKC, trimmed, lower-cased.

    So ``' VIEW'``, ``'view\\t'`` and full-width ``'ＶＩＥＷ'`` all become ``'view'``.
    Plain ASCII values skip the normalizer call. Null stays null.
    """
    col = _col(c)
    folded = F.when(col.rlike(r"^[\x00-\x7F]*$"), col).otherwise(nfkc(col))
    return F.lower(strip_space(folded))


def java_split(c: Column | str, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty tokens, as Java does.

    ``''`` gives one empty token, a value made only of separators gives none,
    ``'a  b  '`` split on a space gives ``['a', '', 'b']``. Null stays null.
    """
    col = _col(c)
    quoted = re.escape(sep)
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(col.rlike(f"^(?:{quoted})+\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(col, f"(?:{quoted})+\\z", ""), quoted, -1))
    )


def parse_int(c: Column | str, bits: int = 32) -> Column:
    """Text to int (32 bits) or bigint (64) if it is exactly a signed decimal in range.

    No spaces, decimals, hex or other forms; anything else gives null, never an error.
    """
    col = _col(c)
    target = "int" if bits == 32 else "bigint"
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast(target))


def cents(c: Column | str) -> Column:
    """Money to integer cents: value * 100 rounded half up.

    Null where that is no 64-bit integer: for infinite and very large amounts and NaN.
    """
    return F.round(_col(c) * 100).try_cast("bigint")
