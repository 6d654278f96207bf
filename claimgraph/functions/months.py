"""Calendar arithmetic on claim months, which the source stores as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgraph.schema import MONTH

_MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"


def is_valid_month(month: str = MONTH) -> Column:
    """Return true for exactly ``YYYY-MM`` in ASCII digits, and false for anything else, including null."""
    return F.col(month).isNotNull() & F.col(month).rlike(_MONTH_PATTERN)


def to_month_index(month: str = MONTH) -> Column:
    """Return the months since January of year 0, so consecutive months differ by 1, or null for an invalid month."""
    year = F.substring(month, 1, 4).try_cast("int")
    month_of_year = F.substring(month, 6, 2).try_cast("int")
    return F.when(is_valid_month(month), year * 12 + month_of_year - 1)


def format_month_index(index: Column) -> Column:
    """Format a month index as ``YYYY-MM``."""
    return F.when(
        index.isNotNull(),
        F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1),
    )


def extract_year(month: str = MONTH) -> Column:
    """Return the calendar year, or null for an invalid month."""
    return F.when(is_valid_month(month), F.substring(month, 1, 4).try_cast("int"))


def quarter_of(month: str = MONTH) -> Column:
    """Return a label such as ``2024Q1``, or ``undated`` for an invalid month. It is always safe as a folder name."""
    month_str = F.substring(month, 6, 2)
    quarter = (
        F.when(month_str <= "03", "Q1")
        .when(month_str <= "06", "Q2")
        .when(month_str <= "09", "Q3")
        .otherwise("Q4")
    )
    return F.when(
        is_valid_month(month), F.concat(F.substring(month, 1, 4), quarter)
    ).otherwise("undated")
