"""Transformations from DataFrames to DataFrames. They know nothing of where their input is stored.

Exact quantiles, histograms and splits read their input more than once and start work when they are called. Pass them
rows that are stored, or that `salelens.sources.scratch.materialize` has computed, so that the work behind the rows is
done only once.
"""
