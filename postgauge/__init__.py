"""postgauge: Spark jobs that ingest politicians' social-media posts, score them with
pluggable text models and report on their authors.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   - readers and decoders for exports, dumps, rosters, score files and sinks.
* ``functions`` - column expressions for text clean-up, tokenizing and probabilities.
* ``operators`` - reusable relational operators (deduplication, global ranks, scoring,
  standardization, clustering, embeddings).
* ``plans``     - the named jobs built from the pieces above; each takes a session and a
  folder of input tables.
* ``streaming`` - incremental versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
