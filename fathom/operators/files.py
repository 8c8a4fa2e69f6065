"""Static files served under a root folder, and raw request lines answered from them.

The catalog maps exact absolute paths to file contents. A request line is split at single
spaces into method and path; a well-formed ``GET`` request with an absolute path is answered
200 with the content when the path, without trailing slashes, is a catalog path, and 404
otherwise; anything else is answered 400. Matching is byte for byte: no URL decoding, no dot
segments, and a query string stays part of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The catalog is broadcast to the request join only within both bounds.
BROADCAST_ROWS_MAX = 1_000_000
BROADCAST_BYTES_MAX = 64 << 20
#: Requests for one file that a task answers from a larger catalog.
HOT_REQUESTS = 1_000_000
#: Bytes of one file's content that a task puts into answers, likewise.
HOT_BYTES = 64 << 20


def _parts_below(root: str) -> Column:
    rest = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    return F.split(rest, "/", -1)


def check_paths(files: DataFrame, root: str = "/static") -> DataFrame:
    """Every distinct stored path with ``reason``, the first failed check, or null.

    Checks in order: ``wrong_root`` (not under ``root/``), ``malformed`` (ends with ``/`` or
    contains ``//``), ``duplicate`` (on more than one row), ``file_folder_clash`` (another path
    that passes the first two checks lies below it). Passing paths keep their content.
    """
    prefix = root.rstrip("/") + "/"
    per_path = files.groupBy("path").agg(
        F.count("*").alias("_rows"), F.first("content").alias("content")
    )
    placed = F.col("path").startswith(prefix)
    well_formed = ~(F.col("path").endswith("/") | F.col("path").contains("//"))
    candidates = per_path.where(placed & well_formed).select(
        "path", _parts_below(prefix.rstrip("/")).alias("parts")
    )
    # Every proper ancestor folder of a well-placed path; a stored file there clashes.
    folders = candidates.where(F.size("parts") > 1).select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("parts") - 1),
                lambda k: F.concat(F.lit(prefix), F.array_join(F.slice("parts", 1, k), "/")),
            )
        ).alias("path")
    )
    folders = folders.distinct().withColumn("_folder", F.lit(True))
    marked = per_path.join(folders, "path", "left")
    reason = (
        F.when(~placed, F.lit("wrong_root"))
        .when(~well_formed, F.lit("malformed"))
        .when(F.col("_rows") > 1, F.lit("duplicate"))
        .when(F.col("_folder").isNotNull(), F.lit("file_folder_clash"))
    )
    return marked.select("path", "content", reason.alias("reason"))


def catalog(checked: DataFrame, root: str = "/static") -> DataFrame:
    """Servable files: ``path, parts, depth, content, size`` (size in characters)."""
    prefix = root.rstrip("/")
    parts = _parts_below(prefix)
    return checked.where(F.col("reason").isNull()).select(
        "path",
        parts.alias("parts"),
        F.size(parts).cast("bigint").alias("depth"),
        "content",
        F.length("content").cast("bigint").alias("size"),
    )


def parse_requests(requests: DataFrame, *others: str) -> DataFrame:
    """``request_id, method, path, valid`` from raw lines split at every single space.

    Columns named in ``others`` come along.
    """
    tokens = F.split(F.col("line"), " ", -1)
    method = F.get(tokens, 0)
    path = F.get(tokens, 1)
    valid = F.coalesce((method == F.lit("GET")) & path.startswith("/"), F.lit(False))
    return requests.select(
        "request_id", method.alias("method"), path.alias("path"), valid.alias("valid"), *others
    )


def _is_small(files: DataFrame) -> bool:
    """True when both the rows and the content bytes of ``(_key, _body)`` are bounded."""
    size = F.coalesce(F.sum(F.octet_length("_body")), F.lit(0))
    n, size = files.agg(F.count("*"), size).first()
    return n <= BROADCAST_ROWS_MAX and size <= BROADCAST_BYTES_MAX


def _join_spread(requests: DataFrame, files: DataFrame, share: int, share_bytes: int) -> DataFrame:
    """Left join on ``_key`` in which no task gets all requests for a hot file.

    Files asked for more than ``share`` times, or whose answers hold more than ``share_bytes``
    together, are copied, and each copy answers its share.
    """
    n = F.col("count")
    asked_for = requests.where(F.col("_key").isNotNull()).groupBy("_key").count()
    sizes = files.select("_key", F.octet_length("_body").alias("_size"))
    answered = n * F.coalesce("_size", F.lit(0)) / share_bytes
    shares = F.least(n, F.ceil(F.greatest(n / share, answered))).cast("int")
    hot = asked_for.join(sizes, "_key", "left").select("_key", shares.alias("_copies"))
    # Every row stands for a whole share of requests or bytes, so this is small next to the answers.
    hot = F.broadcast(hot.where(F.col("_copies") > 1))
    copies = F.coalesce("_copies", F.lit(1))
    # Requests without a path match nothing, and go anywhere.
    number = F.xxhash64("request_id")
    number = F.when(F.col("_key").isNull(), number).otherwise(F.pmod(number, copies))
    asked = requests.join(hot, "_key", "left").withColumn("_copy", number)
    served = files.join(hot, "_key", "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    served = served.select("_key", F.col("_copy").cast("long"), "_body")
    return asked.drop("_copies").join(served, ["_key", "_copy"], "left").drop("_copy")


def resolve(
    parsed: DataFrame, cat: DataFrame, share: int = HOT_REQUESTS, share_bytes: int = HOT_BYTES
) -> DataFrame:
    """``request_id, status, body`` for parsed requests against a catalog.

    A small catalog is sent to all tasks. Otherwise both sides are shuffled by path, with at most
    about ``share`` requests for one file, and ``share_bytes`` of answers from it, in a task.
    """
    files = cat.select(F.col("path").alias("_key"), F.col("content").alias("_body"))
    key = F.when(F.col("valid"), F.rtrim(F.col("path"), F.lit("/")))
    asked = parsed.withColumn("_key", key)
    if _is_small(files):
        joined = asked.join(F.broadcast(files), "_key", "left")
    else:
        joined = _join_spread(asked, files, share, share_bytes)
    status = (
        F.when(~F.col("valid"), F.lit(400))
        .when(F.col("_body").isNotNull(), F.lit(200))
        .otherwise(F.lit(404))
    )
    return joined.select(
        "request_id",
        status.cast("int").alias("status"),
        F.when(status == 200, F.col("_body")).alias("body"),
    )


def traffic(requests: DataFrame, cat: DataFrame) -> DataFrame:
    """Requests per path in the catalog or asked for: found, n_requests, chars_served, last_requested_at.

    ``requests`` has each ``request_id`` once, with ``line`` and ``received_at``; malformed requests
    count nowhere. The log is added up by path before it meets the catalog.
    """
    valid = parse_requests(requests, "received_at").where("valid")
    asked = valid.groupBy(F.rtrim(F.col("path"), F.lit("/")).alias("path")).agg(
        F.count("*").alias("n"), F.max("received_at").alias("last_requested_at")
    )
    n = F.coalesce("n", F.lit(0))
    return asked.join(cat.select("path", "size"), "path", "full").select(
        "path",
        F.col("size").isNotNull().alias("found"),
        n.alias("n_requests"),
        (n * F.coalesce("size", F.lit(0))).alias("chars_served"),
        "last_requested_at",
    )


def status_counts(responses: DataFrame) -> DataFrame:
    return responses.groupBy("status").agg(F.count("*").alias("n"))
