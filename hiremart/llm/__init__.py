"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
