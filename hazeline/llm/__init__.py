"""Text preprocessing for language models: filtering, deduplication, redaction and tokenization.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each task, so executors need its third-party dependencies but not the package itself. For this to
work, its objects must be captured in task closures, which Spark broadcasts when they are large; an
explicit broadcast variable would pickle their classes by reference.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
