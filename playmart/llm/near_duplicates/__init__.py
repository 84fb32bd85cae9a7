"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

:mod:`signatures` hashes similar sets to the same LSH buckets, :mod:`comparison` verifies candidates on the full
sets, and :mod:`job` runs both on Spark without generating every pair in a bucket.
"""
