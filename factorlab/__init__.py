"""factorlab: recommendation and segmentation on Spark DataFrames.

Matrix-factorization models are trained with Spark ML and kept as ordinary
factor tables; everything downstream (scoring, top-N, clustering, segment
reports, train/test splits, request handling) is a DataFrame plan over those
tables, so it runs unchanged on a laptop or a large cluster.

Layout:

* ``functions``  Column expressions: vector math, strict token parsing, JSON request fields.
* ``sources``    Readers and writers: raw rating/vector/catalog lines, named tables, the model store.
* ``operators``  DataFrame-to-DataFrame building blocks (scoring, top-k, k-means, splits, ...).
* ``plans``      End-to-end jobs over a folder of input tables, one function per report.
* ``streaming``  Structured Streaming forms of ingest, assignment and request answering.
"""

__version__ = "0.1.0"
