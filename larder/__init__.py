"""larder: change-data-capture analytics for restaurant orders on Apache Spark.

The package turns a stream of row-change messages about orders into a lake
(bronze raw messages, silver enriched history, gold counts), keeps the
current state of every order through inserts, updates and deletes, and serves
dashboard metrics, word clouds and ranked full-text search over that state.

Layout:

* ``functions``  column expressions (JSON envelopes, timestamps, tokenizers,
  request validation) that stay inside Spark's code generation;
* ``operators``  DataFrame -> DataFrame building blocks (CDC folding,
  enrichment, aggregates, search index, serving state, ingestion checks);
* ``sources``    readers and writers for extracts, the change topic and the
  lake layers;
* ``streaming``  the Structured Streaming job that lands every micro-batch;
* ``plans``      named end-to-end jobs that take a tables folder.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]
