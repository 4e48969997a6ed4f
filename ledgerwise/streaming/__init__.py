"""Structured Streaming jobs that keep the ledger and its reports current."""
