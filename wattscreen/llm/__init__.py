"""Prepare text corpora for language model training using Spark.

=================== ===============================================================================
``language``        Identify the language of a text with a byte-level convolutional network
``repetition``      Score a text by the fraction covered by duplicate lines and word n-grams
``licenses``        Detect license texts and notices, with their spans and coverage
``credentials``     Detect and redact secrets and their associated identifiers and endpoints
``near_copies``     Cluster near-duplicate documents by exact Jaccard similarity of word shingles
``repeats``         Remove repeated passages with exact substring deduplication
``language_model``  Train a Kneser-Ney n-gram model and score texts by perplexity
``byte_pairs``      Encode texts to byte-level BPE token ids and decode them
``packing``         Tokenize documents and pack them into fixed-length sequences
``neighbours``      Run nearest-neighbour search over embeddings using learned partitions
=================== ===============================================================================

``jobs`` applies each module to a data directory, and ``stages`` wraps five of them as cleaning stages. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
