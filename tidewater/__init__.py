"""tidewater: Spark jobs for a bus-timetable service and a short-post analytics service.

The package is organised by layer:

* ``sources``   - declared schemas, table loading, delimited/JSON readers and writers.
* ``functions`` - ``Column -> Column`` building blocks (time parsing, text cleaning, tokens).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (dedup, counts, TF-IDF, metrics).
* ``plans``     - end-to-end jobs that compose the layers above, one module per domain.
* ``streaming`` - Structured Streaming versions of the jobs that run on arriving posts.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
