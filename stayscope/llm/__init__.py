"""Operators that turn a document corpus into training data for language models.

``passages``           deduplication of long passages across the corpus
``sketches``           bottom-k sketches: Jaccard similarity, containment, distinct shingles
``simhash``            near-duplicate document clustering
``languages``          language identification and per-document language proportions
``lines``              fuzzy line deduplication by edit distance
``token_ledger``       token totals maintained incrementally from signed deltas
``pieces``             sampled SentencePiece encoding, and decoding
``permutation_index``  approximate nearest neighbor search over embeddings
``mixing``             downsampling and upsampling of sources to their target weights
``toxicity``           toxicity scores from two Kneser-Ney language models
``jobs``               jobs that run each operator on the tables in a data directory

Documents are rows with ``doc_id`` and ``text``. Operators that return documents pass all other
columns through, overwriting only those whose names collide with an output column. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
