"""Text cleansing of source codes.

The source pads codes with blanks and tabs and sometimes prefixes them with a
newline; plain ``trim`` only removes spaces, so codes are trimmed of all four
characters and a blank result becomes null.
"""

from pyspark.sql import Column, functions as F

# Characters removed at both ends of codes and labels: space, tab, CR, LF.
TRIM_CHARS = " \t\r\n"


def clean_text(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and LF at both ends (null stays null)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(TRIM_CHARS))


def clean_code(c: Column | str) -> Column:
    """Trimmed code, blank turned into null."""
    t = clean_text(c)
    return F.when(t == "", None).otherwise(t)


def upper_code(c: Column | str) -> Column:
    """Trimmed, upper-cased code, blank turned into null."""
    return F.upper(clean_code(c))


def contains_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive substring test; null text never matches."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))
