"""Maximum inner product search: find the top-k target vectors for each query vector without scoring all pairs.

Targets within the broadcast limit are indexed once and broadcast; see ``broadcast``. Larger catalogs are partitioned
into shards, and the queries are shuffled to those shards; see ``sharded``. Both return the same exact result.

Each query row carries its excluded target ids, limited to those in the tree being searched. Even for a user who has
rated everything, a row holds at most one tree's ids, and the candidate count for other users does not increase.
"""
