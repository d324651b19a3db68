"""Film catalogue analytics on Apache Spark.

The package turns landed web-service responses about films into a raw film
table, cleans that table into one typed row per released film, merges it into
a catalogue, and computes rankings, searches, grouped reports and chart
datasets over the catalogue.  Every operator is a lazy DataFrame
transformation, so Catalyst plans the work and Spark runs it on the cluster.

Sub-packages:

* ``functions``  column expressions (whitespace, numbers, nested text, metrics)
* ``sources``    table, CSV and web-service readers and writers
* ``operators``  DataFrame-to-DataFrame operators
* ``plans``      batch jobs that read, compute and persist whole outputs
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
