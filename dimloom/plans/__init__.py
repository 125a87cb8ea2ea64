"""Dimension builders and the reporting and quality queries around them.

Every builder is a pure function from DataFrames to a DataFrame; reading
sources and writing targets happens in ``dimloom.jobs`` and
``dimloom.plans.refresh``.
"""
