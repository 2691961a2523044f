"""Similarity search over tables of vectors.

A *triple* is one target and two distinct candidates ``key1 < key2``. Its score is the cosine similarity between the
target and the element-wise combination of the candidates. ``grid`` partitions the work across the cluster into cells
of bounded size, ``scoring`` and ``shares`` do the per-cell computation, and the other modules select the results.
"""
