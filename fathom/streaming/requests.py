"""Request logs answered as a stream against a static file catalog.

A request is answered once: repeated deliveries of a ``request_id`` are dropped by streaming
de-duplication, whose state holds one entry per id. Each micro-batch is then answered by the batch
operator, which broadcasts a small catalog and spreads the requests for hot files otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators import files
from fathom.streaming.common import BatchTable


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The stream with every ``request_id`` once."""
    return requests.select("request_id", "line").dropDuplicates(["request_id"])


class BatchAnswerer:
    """``foreachBatch`` function answering one micro-batch of distinct requests.

    Each batch adds to the tables ``responses`` and ``counts`` (running answers per status) below
    ``out``.
    """

    def __init__(self, catalog: DataFrame, out: str) -> None:
        self.catalog = catalog
        self.responses = BatchTable(out, "responses", "request_id long, status int, body string")
        self.counts = BatchTable(out, "counts", "status int, n long")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The stream's own plan would be worked out again by every use.
        requests = batch.persist()
        self.responses.write(files.resolve(files.parse_requests(requests), self.catalog), batch_id)
        requests.unpersist()
        new = files.status_counts(self.responses.at(spark, batch_id))
        running = self.counts.at(spark, batch_id - 1).unionByName(new)
        self.counts.write(running.groupBy("status").agg(F.sum("n").alias("n")), batch_id)
