"""Word statistics over topic streams and versioned wide-column tables, as Spark jobs.

The package reads topic records, socket lines and cell tables, counts words per
2-second batch, keeps replay-safe counters and publishes text reports. Every
operator is a DataFrame transformation built from Spark's own expressions, so the
optimizer can prune columns, push filters into the Parquet scan and pick join
strategies; streaming jobs reuse the same operators inside ``foreachBatch``.
"""

import sys

from pyspark import cloudpickle

# Ship the package's vectorized helpers with each task by value, so Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "session"]
