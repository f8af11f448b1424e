"""Operations on the documents of a language-model training corpus.

The modules here read a ``documents`` table (doc_id, text, lang, source, ...), a
``conversations`` table or a ``benchmark`` table and return DataFrames. Functions that run in
Python workers are shipped with the job, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
