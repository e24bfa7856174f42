"""arbora: nested, hierarchical and profiling data work on Spark DataFrames.

Subpackages:

* ``sources``   - typed readers for the raw text tables (call exports, cell lookup,
  vectors, particles, text files, run logs) and seeded generators.
* ``functions`` - reusable column expressions (field splitting, number checks,
  ISO calendar keys, vector arithmetic, seeded hashing).
* ``operators`` - DataFrame-in/DataFrame-out operators: dataflow, nested queries,
  activity profiling, k-means and divisive clustering, quadtree aggregation,
  series statistics.
* ``plans``     - end-to-end jobs that read a folder of tables, run operators,
  write their outputs and return the result as a DataFrame.
* ``streaming`` - Structured Streaming versions of the word count and the
  activity profile.
"""

__version__ = "0.1.0"
