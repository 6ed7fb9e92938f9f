"""eventloom: distributed analytics over hourly code-hosting event archives.

The package is a set of plain functions over Spark DataFrames. The caller owns
the SparkSession; importing the package starts nothing.

Sub-packages:

* ``functions``  column expressions (event dates, JSON line checks, weeks)
* ``operators``  reusable DataFrame transforms (projection, filters, metrics)
* ``sources``    landing-folder readers, manifests, fetching and sinks
* ``plans``      reports and multi-step jobs built from the operators
* ``streaming``  Structured Streaming versions of the landing jobs
* ``jobs``       one function per named query, reading a folder of tables
"""

__version__ = "0.1.0"
