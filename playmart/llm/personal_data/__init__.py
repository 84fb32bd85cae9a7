"""Detect personal data (PII) with weak supervision, without hand-labelled spans.

Broad patterns generate :mod:`candidates`. Regex, gazetteer and context :mod:`labelers` vote on each. The
:mod:`model` estimates labeler accuracies and uses them to train a classifier. :mod:`job` runs the pipeline on Spark.
"""
