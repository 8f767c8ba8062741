"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) in three steps.

``blocks`` replicates points to overlapping blocks and clusters each block independently, ``crowding`` reduces hot
blocks without changing their result, and ``fragments`` merges clusters that were split at block boundaries.
"""
