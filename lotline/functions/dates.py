"""Sale dates: text to date, rejecting anything that is not a real calendar date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_sale_date(col: str | Column) -> Column:
    """The date written as YYYY-MM-DD, or NULL for NULL, '0000-00-00' or an impossible date.

    The strict parser returns NULL for dates such as 2017-02-30; the shape check rejects text that a
    lenient parser might still read (missing zeros, blanks).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def month_bin(month: str | Column) -> Column:
    """Right-closed quarter label of a month number: (0, 3], (3, 6], (6, 9] or (9, 12]."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.when((m > 0) & (m <= 3), "(0, 3]")
            .when((m > 3) & (m <= 6), "(3, 6]")
            .when((m > 6) & (m <= 9), "(6, 9]")
            .when((m > 9) & (m <= 12), "(9, 12]"))


MONTH_BINS = ["(0, 3]", "(3, 6]", "(6, 9]", "(9, 12]"]
