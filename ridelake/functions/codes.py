"""Decoding of trip code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their descriptions; any other code decodes to NULL.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_description(code: Column | str) -> Column:
    """Description of a payment type code, NULL for unknown codes and NULL."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for value, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(code == value, F.lit(text)) if expr is None
                else expr.when(code == value, F.lit(text)))
    return expr
