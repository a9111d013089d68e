"""Clustering of location signals on Spark, in batch and on streams.

Subpackages: ``sources`` (readers), ``functions`` (column expressions),
``operators`` (cleaning, assignment, seeding, k-means, online k-means, slots),
``sinks`` (table writers), ``plans`` (the queries) and ``streaming`` (the live
Structured Streaming jobs).
"""
