"""valuelens: earnings and valuation time series on Spark.

The library ingests weekly earnings workbooks (as a table of spreadsheet cells)
and daily real-interest-rate observations for many equity indexes, keeps
quarterly history, forecast vintages and an annual sector panel up to date, and
derives the valuation series behind the index and sector reports.

Layout:

* ``functions``  - Column expressions (quarter keys, cell dates, file names, labels).
* ``sources``    - table scans with explicit schemas, workbook decoding,
                   versioned table publishing and the JSON ledger.
* ``operators``  - DataFrame-to-DataFrame building blocks (sheet parsing,
                   file selection, valuation, sectors, vintages, merges).
* ``plans``      - whole jobs: the update run, a rebuild and the reports; and
                   ``plans.jobs``, one ``(spark, root)`` function per query.
* ``streaming``  - the update run and the quarter-end rate as restartable streams.
"""

__version__ = "0.1.0"
