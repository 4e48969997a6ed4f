"""Spark analytics for household cash books and investment portfolios.

Raw spreadsheet exports are cleaned into typed tables, form submissions and
edit logs are applied to them, and monthly cash and portfolio reports are
computed for many books at once, all as DataFrame operators built from
standard Spark functions.
"""

__version__ = "0.1.0"
