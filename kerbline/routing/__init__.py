"""Street graphs: geocoding, snapping to junctions, distances, routes and connected components.

Spark handles the joins, tiling and iteration. Python code runs only inside tasks, on one tile of
streets or one block of junctions at a time, both of which are bounded in size.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
