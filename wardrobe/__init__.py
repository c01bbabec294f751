"""Retail purchase analytics and recommendation on Spark.

The package cleans and profiles a fashion-retail catalogue, customer master data and a
purchase log, mines which articles the same customers buy, and gives every customer a
ranked list of twelve articles from their recent purchases, co-purchase partners and
current best sellers.

Layout:

* ``sources``   -- declared schemas, table readers, CSV and table sinks.
* ``functions`` -- column expressions (customer keys, log price, id formatting).
* ``operators`` -- DataFrame -> DataFrame building blocks (statistics, ranking,
  candidate generation, pair mining).
* ``plans``     -- named jobs and reports that read the tables from a folder.
* ``streaming`` -- Structured Streaming versions of the running reports.
"""

__version__ = "0.1.0"
