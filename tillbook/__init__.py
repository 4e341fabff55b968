"""tillbook: a daily e-commerce sales job and its reports, built on Spark DataFrames.

The package reads nested order records, a hand-maintained customer list and a
refund list, cleans the dirty values they carry, sets aside invalid item lines,
deduplicates orders deterministically and produces a clean order table and a
daily revenue summary by city and channel, net of refunds.

Layout:

- ``functions``: ``Column -> Column`` expressions (flags, amounts, dates, CSV text).
- ``sources``: readers for the input tables and raw files.
- ``operators``: ``DataFrame -> DataFrame`` steps (explode, split, dedup, joins, totals).
- ``plans``: end-to-end compositions of the steps, one per report.
- ``sinks``: table and CSV writers.
- ``streaming``: the same logic kept current over arriving files.
- ``reports``: every report as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
