"""hearth: property-search crawl analytics on Spark.

The library turns tables of markets, crawl requests, stored search-result pages
and request logs into URL frontiers, extracted listings, typed listing fields and
reports. Every operator is a plain function from DataFrames to a DataFrame, so
operators compose with ``DataFrame.transform`` and run unchanged from a laptop
to a large cluster.
"""

__version__ = "0.1.0"
