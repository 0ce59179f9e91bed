"""trellis: citation analytics, lookup-adjusted totals and photo indexing on Spark.

Every job is a function from DataFrames to a DataFrame. Planning, shuffles and
execution are left to Spark; Python runs only inside two Arrow-batched helpers
(the EXIF reader and a caller-supplied plate recognizer) and one vectorised
Unicode folding step of the file-name sanitiser.

Sub-packages:

* ``sources``   -- typed readers for the input tables and raw text files, and sinks.
* ``functions`` -- column expressions (parsing, hashing, JSON, coordinates).
* ``operators`` -- reusable DataFrame operators (lookups, newest-first lists, EXIF).
* ``plans``     -- the end-to-end jobs, one function per result table.
* ``streaming`` -- the photo jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
