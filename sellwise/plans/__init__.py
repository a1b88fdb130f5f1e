"""Batch jobs over the sell-out tables.

Each public function taking ``(spark, base)`` reads the tables it needs from
the folder ``base`` and returns the job's result as a DataFrame; jobs with an
output table also take the location to write. Module-level ``*_SQL``
constants state, in plain SQL over the same tables, what a job returns; the
tests compare the two.
"""
