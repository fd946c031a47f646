"""NumPy kernels that run inside tasks on bounded chunks prepared by Spark.

These modules are pickled by value and shipped with their tasks, so executors do not need this
package installed. They must not import from it.
"""

from pyspark import cloudpickle

from candlemill.kernels import frames, holding, recurrence, tallies

cloudpickle.register_pickle_by_value(frames)
cloudpickle.register_pickle_by_value(holding)
cloudpickle.register_pickle_by_value(recurrence)
cloudpickle.register_pickle_by_value(tallies)
