"""Training data preparation for language models: filtering, deduplication and packing.

See README.md in this directory for the operators. They share these conventions:

- Each input row is one document. IDs may be null or duplicated; null text is treated as empty.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Data that is read more than once is first materialized in ``spark.checkpoint.dir``, so it
  survives executor loss. Most operators therefore trigger Spark jobs eagerly.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
