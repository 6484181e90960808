"""Decoding of coded fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration source codes and their channel names; any other text is 'other'.
REGSOURCE_NAMES = {"1": "PC", "2": "MOBILE", "3": "APP", "4": "WECHAT"}
OTHER_CHANNEL = "other"


def decode_regsource(c: Column) -> Column:
    """Exact-text lookup of the registration channel; NULL and unknown codes give 'other'."""
    expr = None
    for code, name in REGSOURCE_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr.otherwise(OTHER_CHANNEL)
