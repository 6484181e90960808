"""Column expressions shared by the jobs: masking, code decoding and exact decimals."""

from campusdw.functions.masking import mask_name, mask_phone, redact
from campusdw.functions.codes import REGSOURCE_NAMES, decode_regsource
from campusdw.functions.numbers import (
    DECIMAL_TEXT,
    parse_decimal,
    rounded_mean,
    rounded_share,
    score_band,
    day_to_date,
)

__all__ = [
    "mask_name", "mask_phone", "redact", "REGSOURCE_NAMES", "decode_regsource", "DECIMAL_TEXT",
    "parse_decimal", "rounded_mean", "rounded_share", "score_band", "day_to_date",
]
