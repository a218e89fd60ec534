"""codeloom: package-usage analytics over source code and commit history, on Spark.

The library mines Python source files and their commit history to answer three questions:

* trends: how many files adopt each package over time (first-seen counts, monthly curves);
* network: which packages are imported together, how strongly (NPMI), and what to suggest next;
* topics: what package docstrings are about (TF-IDF, NMF and LDA).

Every operator is a function from DataFrames to a DataFrame. Modules:

``sources``    readers and writers: declared table schemas, JSON lines, count files, stores
``functions``  column expressions: import and docstring extraction, tokenisation
``operators``  DataFrame operators: extraction, trends, co-occurrence, recommendation, graph, topics
``plans``      end-to-end jobs taking ``(spark, data_dir)`` over the four input tables
``streaming``  Structured Streaming versions of the incremental counts
"""

__version__ = "0.1.0"
