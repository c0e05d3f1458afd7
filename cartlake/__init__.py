"""cartlake: grocery-basket analytics on Spark.

The package lands zipped CSV exports in a Parquet lake, loads them into a
star schema with range-partitioned, sorted fact tables, builds the report
tables and runs the analytics, dashboards, data-quality checks, streaming
jobs and models that sit on top.  Everything is a DataFrame job; nothing
passes table rows through the Spark driver.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Functions that run inside Python tasks (archive readers, pandas UDFs,
# stateful stream functions) are shipped by value, so executors need only
# pyspark, pandas and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
