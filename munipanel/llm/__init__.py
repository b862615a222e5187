"""Text preprocessing operators for LLM training. The rest of the library does not depend on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator reads only its
documented columns, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
