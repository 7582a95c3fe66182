"""Label normalization for case, padding and Unicode homoglyphs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN = "abcdefghijklmnopqrstuvwxyz"
_FULL_WIDTH = "".join(chr(ord("ａ") + offset) for offset in range(len(_LATIN)))
# Maps Cyrillic and Greek letters to the Latin letters they resemble.
_HOMOGLYPHS = dict(zip("аеіјкорсѕухѵԝ", "aeijkopcsyxvw")) | dict(zip("αικνο", "aikvo"))


def strip_padding(column: str) -> Column:
    """Strip leading and trailing whitespace and invisible formatting characters."""
    return F.regexp_replace(
        column, r"(?U)^[\s\p{Cf}]+|(?<![\s\p{Cf}])[\s\p{Cf}]+\z", ""
    )


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, and map full-width letters and homoglyphs to ASCII."""
    from_chars = _FULL_WIDTH + "".join(_HOMOGLYPHS)
    to_chars = _LATIN + "".join(_HOMOGLYPHS.values())
    return F.translate(F.lower(strip_padding(column)), from_chars, to_chars)
