"""Distributed training of tree ensembles on Spark.

MLlib has no extremely randomised trees, and its boosting has no leaf limit, leaf regularisation or early-stopping
patience. Random forests share the same implementation, which makes their results independent of partitioning.

``blocks`` stores the training data as a cached DataFrame and aggregates over it. ``forest``, ``boosting`` and
``best_first`` orchestrate the training passes. ``splits``, ``tables``, ``subtrees``, ``random_subtrees`` and ``nodes``
implement the NumPy routines run in each task, and ``ensemble`` handles prediction.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
