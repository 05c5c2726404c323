"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns one; ``jobs`` applies each to a
folder of tables. Intermediate tables go to fresh run folders under the shared
folder that ``spark.checkpoint.dir`` names.
"""

import sys

from pyspark import cloudpickle

# Executors need numpy, pandas and the tokenizer libraries, but not this package:
# its functions travel inside the tasks that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
