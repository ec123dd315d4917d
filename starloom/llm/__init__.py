"""Jobs that prepare text for training language models: filtering, deduplication, scanning and counting."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
