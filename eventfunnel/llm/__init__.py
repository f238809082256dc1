"""Operators that prepare text for language-model training.

Each module holds one operator over a table of texts: quality rules, toxicity scores,
secret scans, personal-data surrogates, web archives, byte-level BPE, token stores,
repeated-passage removal, near-duplicate groups, benchmark decontamination, dataset manifests,
licence scans and hard negatives.
:mod:`eventfunnel.llm.queries` applies them to a folder of tables.

Functions that run inside Python workers are shipped with the task, so executors need
the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
