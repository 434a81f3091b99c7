"""gristmill: analytics jobs for exploring, cleaning and modelling tables on Spark.

The package is organised in layers:

* ``sources``   -- declared schemas, table loading, file and nested-document I/O.
* ``functions`` -- ``Column -> Column`` helpers (text, dates, numbers, arrays, vectors).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (filters, joins,
  aggregates, windows, ordering, reshaping, features and models).
* ``plans``     -- end-to-end analyses, one module per subject area; each public
  job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the same feeds.
"""

__version__ = "0.1.0"
