"""Operators: filters, deduplication, segments, daily features, history rules.

Each operator takes and returns DataFrames and is composed with
``DataFrame.transform`` into the jobs in :mod:`packwatch.plans`.
"""
