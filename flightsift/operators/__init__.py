"""DataFrame operators: cleaning, encoding, scoring, sampling, models and metrics.

Each operator takes and returns DataFrames (or small fitted objects) and
works on any labelled table, not only flights.
"""
