"""aerotune: Spark DataFrame jobs for on-time flight records and a music catalog.

The package validates raw flight records, reports the monthly delay of the
busiest airports and airlines, finds one-stop itineraries, clusters songs by
their audio and popularity features, links download counts to catalog songs
and trains and serves a download-count model.

Layout:

* ``functions`` -- column expressions (clock arithmetic, text keys, number parsing).
* ``sources``   -- readers, parsers and writers for the raw inputs and outputs.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs over a folder of tables, one function per result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
