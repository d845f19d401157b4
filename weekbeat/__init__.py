"""Week-on-week productivity reporting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers that run on executors are serialised with their tasks.
# Executors then do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
