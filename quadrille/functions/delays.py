"""Column expressions for flagging and binning delays given in minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

DELAY_THRESHOLD = 15
UNKNOWN_BIN = -1


def exceeds(column: str, threshold: float = DELAY_THRESHOLD) -> Column:
    """Return 1 if the column is greater than ``threshold``, otherwise 0 (including for null)."""
    return expr(f"IF(`{column}` > {threshold}, 1, 0)")


def delay_bin(column: str, third_bin_end: float = 44) -> Column:
    """Bin a delay: 0 for early, 1 to 4 in 15-minute steps, and :data:`UNKNOWN_BIN` for null.

    By default, bin 3 ends at 44 and bin 4 starts at 45, so delays in [44, 45) map to :data:`UNKNOWN_BIN`.
    This matches the specification of the delay decision trees. Pass ``third_bin_end=45`` to close the gap.
    """
    delay = f"`{column}`"
    return expr(
        f"CASE WHEN {delay} < 0 THEN 0 WHEN {delay} < 15 THEN 1 WHEN {delay} < 30 THEN 2"
        f" WHEN {delay} < {third_bin_end} THEN 3 WHEN {delay} >= 45 THEN 4 ELSE {UNKNOWN_BIN} END"
    )
