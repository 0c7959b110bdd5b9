"""tessera: profile raw marketplace extracts and model them as a star schema on Spark.

The package is a set of DataFrame-in, DataFrame-out operators (``operators``,
``functions``), readers and writers (``sources``), the jobs composed from them
(``plans``) and their streaming variants (``streaming``).  Every job is declared
with the DataFrame API so Catalyst and adaptive execution choose the physical
plan; no job collects table data to the driver.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# The pandas UDFs and stateful functions defined in this package are pickled
# by value, so executors run them without the package installed or shipped
# with --py-files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
