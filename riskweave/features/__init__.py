"""Credit features, aggregated from monthly records to one row per applicant.

A feature group is a function that returns named column expressions. Groups with the same grain
share a single ``select`` or aggregation, so adding groups requires no extra scan or shuffle.

Time columns are offsets from the current application: negative values are in the past and the
maximum is the most recent. String comparisons are exact. Duplicate rows are counted. Missing
history yields null, never 0.
"""
