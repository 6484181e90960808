"""Masking of personal fields in the member log.

Characters are Unicode code points (Spark's string functions count code
points), so a Chinese name keeps its first character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TO_END = 2_147_483_647


def mask_name(c: Column) -> Column:
    """First character followed by ``XX``; an empty name gives ``XX``; NULL stays NULL."""
    return F.concat(F.substring(c, 1, 1), F.lit("XX"))


def mask_phone(c: Column) -> Column:
    """First three characters, five stars, then the ninth character onward.

    ``13812345678`` gives ``138*****678`` and ``1234567`` gives ``123*****``.
    """
    return F.concat(F.substring(c, 1, 3), F.lit("*****"), F.substring(c, 9, _TO_END))


def redact(c: Column) -> Column:
    """Six stars on every row, whatever the value (NULL included)."""
    return F.lit("******")
