"""Listening reports, built from the star schema's plays or directly from the event log.

Functions that take ``plays`` accept either the stored fact table or the plays derived by ``plans.star``.
"""
