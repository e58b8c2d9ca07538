"""lmframe: apply language models to tables with Spark.

The library is a set of DataFrame and Column operators for five kinds of work:
extracting structured fields from text, keeping and searching keyed vector
indexes, preparing chat training data and training classifiers, translating
text with saved models, and preparing, running and evaluating tool-using
agents.  Models are pluggable backends; the built-in backends are small
deterministic classical methods (regular expressions, feature hashing, Naive
Bayes, glossary lookup, retrieval), not language models, so every operator runs
offline and can be tested exactly.

Subpackages:

* ``sources``   -- declared table schemas, readers and writers, keyed tables.
* ``functions`` -- Column-level helpers (prompts, JSON schema checks, vectors).
* ``operators`` -- DataFrame operators, one module per kind of work.
* ``streaming`` -- Structured Streaming jobs with restartable keyed sinks.
* ``plans``     -- whole jobs that read a folder of tables and return results.
"""

import sys

__version__ = "0.1.0"

# Task code of this package (model backends, k-NN kernels) travels to Python
# workers by value, so executors run it without having the package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
