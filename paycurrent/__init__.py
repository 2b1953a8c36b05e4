"""Merchant payments analytics on Spark: reports, ledger transitions, audit feeds and streams."""

# Part of every stored batch id, so outputs written by another version are not reused.
__version__ = "0.1.1"
