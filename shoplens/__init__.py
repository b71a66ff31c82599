"""shoplens: Spark reports over a web shop's session export, raw hit log and product catalog.

Subpackages:

- ``sources``: declared schemas and readers with partition and column pruning.
- ``functions``: column expressions (period labels, exact rounded ratios).
- ``operators``: reusable DataFrame operators (final session versions, unnesting,
  sessionization, deduplication of resent hits).
- ``plans``: the reports, each a function from DataFrames to a DataFrame.
- ``streaming``: Structured Streaming jobs over the hit log and session exports.

``shoplens.jobs`` wires readers and reports into runnable jobs taking a Spark
session and a tables folder.
"""

__version__ = "0.1.0"
