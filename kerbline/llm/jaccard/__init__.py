"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

This is a Spark implementation of Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in
exact set similarity join" (2017):

- ``shingles`` converts texts to shingle sets, ordered with the rarest shingles first;
- ``candidates`` groups highly similar sets into families, and generates candidate family pairs
  from posting lists that are split into blocks and pruned by position;
- ``links`` verifies candidates, computing each set's overlaps incrementally from those of a highly
  similar set;
- ``components`` and ``join`` use the resulting links to assign each document to a cluster.
"""
