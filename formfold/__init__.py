"""formfold: turn folders of multi-record business documents into queryable Spark tables.

The package is a library of DataFrame -> DataFrame operators that compose with
``DataFrame.transform``:

* ``sources``   - document folders (batch and streaming) and stored tables.
* ``functions`` - column expressions: strict value casts, labelled-layout cells,
                  extraction-envelope access.
* ``operators`` - parsing, element handling, record chunking, field extraction,
                  envelope flattening, reconciliation, quality rules, duplicate
                  detection and model backends.
* ``plans``     - named reports and jobs over the stored tables, and the
                  folder-to-tables refresh job.
* ``streaming`` - incremental ingest and publish jobs on Structured Streaming.

Repair orders are one preset (``formfold.presets``); invoices are a second one.
"""

__version__ = "0.1.0"
