"""starledger: an incremental order-analytics warehouse built on Spark.

Raw order headers, order lines and monthly sales targets land as files. The
library types and cleans them with built-in Spark column expressions, models
them as a star schema with stable surrogate keys, gates each load on data
quality checks, commits loads in a retry-safe way, and publishes reports such
as monthly revenue, top customers and revenue rankings.

Subpackages:

* ``functions`` -- column expressions (date parsing, blank handling, labels).
* ``sources`` -- fixed-schema readers and writers for feeds and warehouse tables.
* ``operators`` -- DataFrame -> DataFrame building blocks (star, staging,
  reports, quality checks, feed audits, approximate statistics).
* ``plans`` -- end-to-end jobs that read a data folder and return a DataFrame.
* ``streaming`` -- Structured Streaming front ends over the landing feeds.
"""

__version__ = "0.1.0"
