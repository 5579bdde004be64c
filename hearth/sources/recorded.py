"""Answers from a table of recorded responses, in place of the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.layout import first_per_key

NOT_RECORDED = "not recorded"


def recorded_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """``requests`` with ``http_status, html, fetch_error`` as recorded for their crawl and
    URL in ``responses`` (``crawl_id, url, http_status, error, html``). A request fails
    with the recorded error, or as ``not recorded`` if there is no row."""
    one = first_per_key(responses, ["crawl_id", "url"])
    failed = F.when(F.col("_known").isNull(), F.lit(NOT_RECORDED)) \
        .when(F.col("http_status").isNull(), F.coalesce("error", F.lit(NOT_RECORDED)))
    return (requests.join(one.withColumn("_known", F.lit(True)).hint("merge"),
                          ["crawl_id", "url"], "left")
            .select(*requests.columns, "http_status",
                    F.when(F.col("http_status").isNotNull(), F.col("html")).alias("html"),
                    failed.alias("fetch_error")))
