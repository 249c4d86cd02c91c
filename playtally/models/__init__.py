"""Projections and predictive models trained on the logs.

Each prediction takes a cutoff date and trains only on earlier rows, so it can be evaluated against
later outcomes.
"""
