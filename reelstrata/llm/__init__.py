"""Text corpus preparation for language-model training: filter, deduplicate, scan, score and mix.

Conventions shared by all operators:

- Null text is treated as an empty string, and text is never truncated.
- An operator reads only the columns it specifies, so other columns never cause name collisions.
  Operators that filter or rewrite documents pass the other columns through unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the session's checkpoint directory to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
