"""segmenta: segment large rating tables with k-means on Spark and explain the segments.

The library is a set of functions that take and return Spark DataFrames:

* ``segmenta.sources``   -- CSV and JDBC readers and writers, table loading.
* ``segmenta.functions`` -- column expressions: label recoding, role taxonomies, feature packing.
* ``segmenta.operators`` -- k-means fitting and scoring, reports, agreement, scaling and PCA, audits.
* ``segmenta.plans``     -- end-to-end jobs built from the operators (segmentation, sweeps, exports).
* ``segmenta.streaming`` -- Structured Streaming jobs over arriving rating cards.
"""

__version__ = "0.1.0"
