"""runlens: analytics over continuous-integration test results, on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``runlens.operators``), readers for the CI tables, logs, YAML templates and
the job-event stream (``runlens.sources``), reusable column expressions
(``runlens.functions``), ready-made jobs that read a folder of tables and run
one report each (``runlens.plans``) and Structured Streaming jobs over the
event stream (``runlens.streaming``).
"""

import sys

from pyspark import cloudpickle

# Spark sends the library's Python functions whole, so workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
