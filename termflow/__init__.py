"""termflow: state-trajectory analytics on Spark.

Cleans per-period entity records (students and terms by default), labels each
history with a finite automaton, estimates Markov transition probabilities,
trains and evaluates a class-balanced random forest for the next state and
scores requests in batch or as a stream.  Every job is a DataFrame plan.
"""

import sys as _sys

try:  # ship this package's functions to executors by value: no install needed
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pragma: no cover - older cloudpickle
    pass
