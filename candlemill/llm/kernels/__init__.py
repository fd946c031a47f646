"""Python kernels for the corpus operators, which run on bounded chunks of data prepared by Spark.

Kernels are pickled by value and shipped with their tasks, so executors do not need this package
installed. They must therefore not import from the rest of the package.
"""

from pyspark import cloudpickle

from candlemill.llm.kernels import (
    byte_pairs,
    kmeans_tree,
    tag_paths,
    texts,
    toxic_signals,
    vantage_tree,
    warc_records,
)

for _kernel in (
    byte_pairs,
    kmeans_tree,
    tag_paths,
    texts,
    toxic_signals,
    vantage_tree,
    warc_records,
):
    cloudpickle.register_pickle_by_value(_kernel)
