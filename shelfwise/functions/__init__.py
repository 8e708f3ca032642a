"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from shelfwise.functions.text import clean_code, clean_text, contains_ci, upper_code
from shelfwise.functions.money import dsum, money, r, resum, safe_div
from shelfwise.functions.labels import payment_label, unit_label
from shelfwise.functions.errors import abs_pct_error, sym_pct_error

__all__ = [
    "clean_code", "clean_text", "contains_ci", "upper_code",
    "dsum", "money", "r", "resum", "safe_div",
    "payment_label", "unit_label",
    "abs_pct_error", "sym_pct_error",
]
