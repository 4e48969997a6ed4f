"""Queries and jobs that read a data folder, compose operators and return or write results."""
