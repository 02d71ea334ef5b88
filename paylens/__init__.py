"""paylens: Spark jobs for quarterly digital-payment statistics.

The library turns a delivery log of nested JSON documents into nine flat
tables (transactions, users and insurance by state, district and top list),
keeps those tables clean, and answers analytical questions over them.  Every
job is a lazy DataFrame plan built from Spark's own operators, so it runs the
same on a laptop and on a cluster.

Layout:

* ``paylens.sources``   - reading the delivery log and stored tables
* ``paylens.functions`` - column expressions (strict JSON checks, path keys,
  safe division, rounding, name normalisation)
* ``paylens.operators`` - DataFrame transforms (flattening, deduplication,
  ranking, growth, shares)
* ``paylens.plans``     - named jobs over a folder of tables
* ``paylens.streaming`` - incremental and streaming maintenance of tables
"""

__version__ = "0.1.0"
