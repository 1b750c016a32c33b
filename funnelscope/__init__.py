"""Sales-funnel analytics on Spark, from a CRM's edit log to published conversion rates."""

import sys

from pyspark import cloudpickle

from funnelscope.funnel import STANDARD_FUNNEL, Funnel, Stage

__all__ = ["STANDARD_FUNNEL", "Funnel", "Stage"]
__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
