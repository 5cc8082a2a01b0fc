"""ratewise: product-review preparation and rating prediction as Spark jobs.

The package turns raw catalogue and review records into a training table
(normalised text pools, TF-IDF vectors, standardised image features, dense
id codes), trains a hybrid collaborative and content-based rating model, and
reports error and correlation metrics.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the whole chain.

Sub-packages:

* ``sources``   -- typed readers and writers: tables, raw JSON, image store, CSV sinks
* ``functions`` -- column expressions: text, file names, vectors, statistics
* ``operators`` -- DataFrame operators: filters, ranking, TF-IDF, features, model
* ``plans``     -- composite jobs built from the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, grouped-map trainers) are
# shipped by value, so executors need Spark and the scientific stack but not
# this package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
