"""Text corpus preprocessing for language-model training.

Each module is one step: ``toxicity``, ``quality``, ``jaccard``, ``decontamination``, ``pii``, ``secret_scan``,
``chat``, ``pieces``, ``packing``, ``sharding``, ``collocations``, ``whitening``, and ``warc_files`` with ``captures``.
``queries`` runs them directly on a directory of input tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
