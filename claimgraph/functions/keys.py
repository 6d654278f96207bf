"""Tests on NPIs and procedure codes. Keys are compared exactly: never trimmed, case-folded or validated."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgraph.schema import BILLING, KEY_COLUMNS, MAX_TEXT_LENGTH, SERVICING


def all_non_empty(*columns: str) -> Column:
    """True if every column is neither null nor empty; never null itself. A space counts as a value."""
    return reduce(
        operator.and_,
        (F.col(name).isNotNull() & (F.col(name) != "") for name in columns),
    )


def null_if_empty(column: str) -> Column:
    """The column's value, with empty text turned into null."""
    return F.when(F.col(column) != "", F.col(column))


def is_referral(billing: str = BILLING, servicing: str = SERVICING) -> Column:
    """True if one provider billed for the service of another."""
    return all_non_empty(billing, servicing) & (F.col(billing) != F.col(servicing))


def get_rejection_reason() -> Column:
    """Why a claims row does not fit the typed table, naming its first over-long column; null if it fits."""
    return F.coalesce(
        *(
            F.when(_exceeds_max_length(name), f"too_long: {name}")
            for name in KEY_COLUMNS
        )
    )


def too_long() -> Column:
    """True if any text of a claims row is longer than the typed table allows."""
    return get_rejection_reason().isNotNull()


def first_md5_byte(column: str) -> Column:
    """A number from 0 to 255 that any other system can derive from the same text."""
    return F.conv(F.substring(F.md5(column), 1, 2), 16, 10).cast("int")


def _exceeds_max_length(column: str) -> Column:
    # The byte length is stored with the text, so characters are only counted for the rare long value.
    return (F.octet_length(column) > MAX_TEXT_LENGTH) & (
        F.length(column) > MAX_TEXT_LENGTH
    )
