"""Load, model and validate an art collection's data on Apache Spark.

Each layer builds on the ones listed before it:

* ``functions``: column expressions for dates, text, URLs, keys and JSON
* ``operators``: reusable DataFrame transformations that handle data skew
* ``sources``: input tables, the web API, CSV files and warehouse tables
* ``checks``: data-quality checks that return their violations
* ``plans`` and ``streaming``: the collection's batch and streaming jobs
"""

__version__ = "0.1.0"
