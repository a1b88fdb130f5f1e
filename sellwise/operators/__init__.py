"""Composable ``DataFrame -> DataFrame`` operators over the sell-out tables.

Column names are arguments with the usual names as defaults, since the same
measure is called ``volume`` in one table and ``qty`` in another.
"""
