"""minutebars: minute-bar market data analytics on Apache Spark.

The library reads raw bar downloads, feed replies and the login store, merges
overlapping downloads into one bar history, and derives daily, hourly and
running results from it.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and partitions the
work; I/O lives in :mod:`minutebars.sources` and composed jobs in
:mod:`minutebars.plans`.

All bar times are exchange wall-clock times held as UTC timestamp values, so
sessions must run with ``spark.sql.session.timeZone=UTC``
(:func:`minutebars.session.use_wall_clock` sets it).
"""

__version__ = "0.1.0"
