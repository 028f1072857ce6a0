"""Match student profiles to opportunities on Spark, from the CV export to ranked shortlists."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need fitrank installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
