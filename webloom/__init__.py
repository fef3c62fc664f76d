"""webloom: web-archive and text-collection analytics on Spark.

Every job is a plain function over DataFrames (or Columns), so Catalyst can
prune, push down and plan it. Sub-packages:

- ``functions``: Column -> Column helpers (dates, hosts, markup, text).
- ``sources``: readers for archive tables, derivatives, lists and vectors.
- ``sinks``: writers for derivatives, token files, lists and vector exports.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: named jobs that read a folder of tables and return a result.
- ``streaming``: Structured Streaming versions of the derivative and counts.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python code that runs inside tasks (the Unicode UDF, the W/ARC reader) is
# shipped with the task by value, so executors need not have this package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
