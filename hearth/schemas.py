"""Declared schemas of the crawl tables.

Readers check stored files against these before any row is used, so a file
with a missing column or a changed type fails the job instead of producing
quietly wrong results.
"""

from pyspark.sql import types as T

MARKETS = T.StructType([
    T.StructField("seed_idx", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("capital", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("seeds", T.ArrayType(T.IntegerType())),
    T.StructField("max_page", T.IntegerType()),
    T.StructField("delay_s", T.DoubleType()),
    T.StructField("trigger", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

FETCH_LOG = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("seed_idx", T.IntegerType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

SITE_RESPONSES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("html", T.StringType()),
])

TABLES = {
    "markets": MARKETS,
    "crawl_runs": CRAWL_RUNS,
    "search_pages": SEARCH_PAGES,
    "fetch_log": FETCH_LOG,
    "site_responses": SITE_RESPONSES,
}

# Key of a stored page: rows equal on it are identical copies.
PAGE_KEY = ["crawl_id", "url", "fetched_at"]
# Key of one listing item on a stored page.
ITEM_KEY = ["crawl_id", "url", "fetched_at", "pos"]
