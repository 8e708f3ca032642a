"""Business defaults shared by the jobs.

Every job takes ``as_of`` ("today") as a parameter and never reads the
clock; the default below is the close of the extract period the jobs are
run against when no date is given.
"""

from datetime import date

# Close of the extract period: the last business date the store's
# extracts cover.
DEFAULT_AS_OF = date(2026, 6, 30)

# Cleansed facts keep only business dates from this day on.
MIN_BUSINESS_DATE = date(2020, 1, 1)

# Status codes of sales and purchase documents: 'B' valid, 'A' void.
VALID_STATUS = "B"
VOID_STATUS = "A"

# Placeholder names used by the marts when a dimension has no name.
NO_NAME = "SIN NOMBRE"
