"""Reusable DataFrame transformations for building plans, jobs and streams.

Logs can be heavily skewed by a single user, game or duplicated row. The operators therefore
aggregate before joining or sorting, so the data per key in a task is bounded by the time range
(an account's days or hours) rather than the input row count.
"""
