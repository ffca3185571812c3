"""linewise: batch and streaming analytics over raw text lines on Apache Spark.

Raw lines from web servers, phone switches, wallet exports and batch files are
parsed into typed DataFrames with Spark's own column expressions, then counted,
summed, sorted and scanned with the DataFrame API.  Every function returns a
lazy DataFrame; Catalyst plans it and nothing is collected to the driver.

Layout:

* ``functions``  - column expressions (line cleanup, strict number parsing,
  log times, report formats, regex groups).
* ``sources``    - reading text files and tables, writing key/value text and
  typed tables.
* ``operators``  - DataFrame -> DataFrame building blocks: parsers with an
  error policy, aggregations, orderings, graph algorithms and sketches.
* ``plans``      - ready-made queries over a folder of tables, and the
  end-to-end jobs that read input and write text reports.
* ``streaming``  - the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
