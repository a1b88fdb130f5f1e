"""Preparing text for language-model training: extraction, filtering,
de-duplication, tokenization, packing and token files, as Spark jobs.

Nothing else in the library imports this subpackage.
"""
