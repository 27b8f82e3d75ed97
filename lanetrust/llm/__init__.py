"""Prepare text corpora for language model training: filter, deduplicate, mix and format.

Nothing else in the library depends on this subpackage.
"""
