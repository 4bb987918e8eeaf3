"""Jobs that turn a table of documents into training data for a language model.

Each module holds one operator on DataFrames. ``queries`` applies them to the
tables of a folder. A document table has ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``; the operators read only the columns they name, so
further columns never get in their way.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job, so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
