"""Static-file jobs over ``static_files`` and ``request_lines``: catalog and request answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import files
from fathom.session import work_dir
from fathom.sources.tables import read_table

ROOT = "/static"


def _checked(spark: SparkSession, data_dir: str, root: str = ROOT) -> DataFrame:
    return files.check_paths(read_table(spark, data_dir, "static_files"), root)


def file_catalog(spark: SparkSession, data_dir: str, root: str = ROOT) -> DataFrame:
    return files.catalog(_checked(spark, data_dir, root), root)


def build_file_catalog(
    spark: SparkSession, data_dir: str, root: str = ROOT, out_dir: str | None = None
) -> DataFrame:
    """Write excluded paths with their reason and the catalog of servable files."""
    out = out_dir or work_dir(spark, "build_file_catalog")
    checked = _checked(spark, data_dir, root)
    checked.where(F.col("reason").isNotNull()).select("path", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/excluded")
    files.catalog(checked, root).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def catalog_conflicts(spark: SparkSession, data_dir: str, root: str = ROOT) -> DataFrame:
    return _checked(spark, data_dir, root).where(F.col("reason").isNotNull()).select("path", "reason")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_lines").dropDuplicates(["request_id"])


def parse_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.parse_requests(_requests(spark, data_dir))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = files.parse_requests(_requests(spark, data_dir))
    return files.resolve(parsed, file_catalog(spark, data_dir))


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.status_counts(resolve_requests(spark, data_dir))


def file_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each stored file was served, files nobody asked for, and missing paths asked for."""
    return files.traffic(_requests(spark, data_dir), file_catalog(spark, data_dir))


_CHECKED = """
WITH p AS (SELECT path, count(*) AS n, any_value(content) AS content FROM static_files GROUP BY path),
ok AS (SELECT path, string_split(path[9:], '/') AS parts FROM p
       WHERE starts_with(path, '/static/') AND NOT ends_with(path, '/') AND NOT contains(path, '//')),
folders AS (SELECT DISTINCT unnest(list_transform(range(1, len(parts)),
              lambda k: '/static/' || array_to_string(parts[1:k], '/'))) AS path FROM ok WHERE len(parts) > 1)
SELECT p.path, p.content, CASE
  WHEN NOT starts_with(p.path, '/static/') THEN 'wrong_root'
  WHEN ends_with(p.path, '/') OR contains(p.path, '//') THEN 'malformed'
  WHEN p.n > 1 THEN 'duplicate'
  WHEN p.path IN (SELECT path FROM folders) THEN 'file_folder_clash' END AS reason
FROM p
"""

CATALOG_CONFLICTS_SQL = f"SELECT path, reason FROM ({_CHECKED}) WHERE reason IS NOT NULL"

BUILD_FILE_CATALOG_SQL = f"""
SELECT path, string_split(path[9:], '/') AS parts, len(string_split(path[9:], '/'))::BIGINT AS depth,
       content, length(content)::BIGINT AS size
FROM ({_CHECKED}) WHERE reason IS NULL
"""

PARSE_REQUEST_LOG_SQL = """
SELECT request_id, string_split(line, ' ')[1] AS method,
       CASE WHEN len(string_split(line, ' ')) >= 2 THEN string_split(line, ' ')[2] END AS path,
       coalesce(string_split(line, ' ')[1] = 'GET' AND len(string_split(line, ' ')) >= 2
                AND starts_with(string_split(line, ' ')[2], '/'), false) AS valid
FROM (SELECT DISTINCT request_id, line FROM request_lines)
"""

RESOLVE_REQUESTS_SQL = f"""
WITH r AS ({PARSE_REQUEST_LOG_SQL}), c AS ({BUILD_FILE_CATALOG_SQL})
SELECT r.request_id,
       (CASE WHEN NOT r.valid THEN 400 WHEN c.path IS NOT NULL THEN 200 ELSE 404 END)::INTEGER AS status,
       CASE WHEN r.valid THEN c.content END AS body
FROM r LEFT JOIN c ON r.valid AND c.path = regexp_replace(r.path, '/+$', '')
"""

REQUEST_STATUS_COUNTS_SQL = f"SELECT status, count(*)::BIGINT AS n FROM ({RESOLVE_REQUESTS_SQL}) GROUP BY status"

FILE_TRAFFIC_REPORT_SQL = f"""
WITH p AS ({PARSE_REQUEST_LOG_SQL}), c AS ({BUILD_FILE_CATALOG_SQL}),
asked AS (SELECT regexp_replace(path, '/+$', '') AS path, count(*) AS n, max(received_at) AS last_requested_at
          FROM p JOIN (SELECT DISTINCT request_id, received_at FROM request_lines) USING (request_id)
          WHERE valid GROUP BY 1)
SELECT coalesce(c.path, a.path) AS path, c.path IS NOT NULL AS found, coalesce(a.n, 0)::BIGINT AS n_requests,
       (coalesce(a.n, 0) * coalesce(c.size, 0))::BIGINT AS chars_served, a.last_requested_at
FROM c FULL JOIN asked a ON a.path = c.path
"""
