"""Metrics and reports defined as DataFrame transformations. Nothing here writes to a table.

Days are UTC dates, weeks start on Monday, and codes are matched exactly. A plan that takes
``as_of`` reports the state at the start of that date, so it covers data through the previous day.
"""
