"""Text corpus preparation for language model training: filtering, deduplication, scrubbing, tokenising, packing.

Nothing else in the library depends on this subpackage.
"""
