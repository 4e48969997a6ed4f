"""Shareable ledger copies with scaled amounts and no descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import mask_factor


def mask_ledger(ledger: DataFrame, salt: str) -> DataFrame:
    """Every amount times its own factor in [0, 1), descriptions removed.

    The factor is a salted hash of ``txn_id``: stable across runs, retries and
    partitionings, different for another salt, and never flipping a sign or
    growing an amount. This is demo masking for sharing screenshots, not
    anonymisation.
    """
    return ledger.select(
        "ledger_id",
        "txn_id",
        "txn_date",
        (F.col("amount").cast("double") * mask_factor(salt, "txn_id")).alias("amount"),
        "category",
        "is_recurrent",
        "is_included",
    )
