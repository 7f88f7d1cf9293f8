"""Field-service and inventory analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- typed table loading, the request log parser, sinks.
* ``functions`` -- reusable Column expressions (prices, labels, JSON fields).
* ``operators`` -- DataFrame-to-DataFrame jobs over a table bundle.
* ``plans``     -- runnable jobs of ``(spark, location)`` that load tables,
                   run an operator, write any new snapshot and return a report.
* ``streaming`` -- Structured Streaming twins of the stateful batch jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
