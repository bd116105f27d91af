"""ledgerline: rental analytics and re-runnable daily sales ingestion on Spark.

Modules:

* ``ledgerline.operators.rentals`` - catalogue and revenue questions over the
  film-rental tables (films per category, most-rented actors, top-earning
  category, titles not in stock, leading actors of a category).
* ``ledgerline.operators.pages`` - decide which paged API replies a daily
  fetch reads and split them into sales records.
* ``ledgerline.operators.landing`` - scan landing folders of JSON files and
  check them against the fixed four-field sales schema.
* ``ledgerline.plans`` - write jobs: raw JSON zone, Avro staging, CSV export
  and publishing into date folders, backfills and catch-up.
* ``ledgerline.streaming`` - the same loads driven by Structured Streaming.
* ``ledgerline.sources`` - table readers, landing-folder listing and a paged
  REST data source.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
