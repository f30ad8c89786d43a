"""Ingest, roll up and analyse industrial sensor telemetry on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers used in tasks are serialized with them, and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
