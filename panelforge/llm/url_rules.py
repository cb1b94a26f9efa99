"""Judge URLs by lists of rules on hosts and paths, with Spark's own functions only.

A rule covers a host with all its subdomains, and the paths that start as its own
does.  Every URL is expanded into the expressions by which a rule could cover it:
its host and each parent domain, combined with its path's leading folders.  They
meet the rules on the first digits of a digest, the full digest confirms the
meeting, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import store

# Verdict, host and path of the rules that ``page_verdicts`` applies.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# What a URL gets that no rule covers.
DEFAULT_VERDICT = "allow"
# Hexadecimal digits of a digest on which URLs and rules are joined.
KEY_DIGITS = 8

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The same verdicts in DuckDB's SQL, comparing every page with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1), '') AS raw_host,
           coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path FROM pages),
hosts AS (
    SELECT page_id, path, translate(raw_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts),
fits AS (
    SELECT h.page_id, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY h.page_id ORDER BY length(r.host || r.path) DESC) AS place
    FROM hosts h JOIN rules r
      ON (h.host = r.host OR ends_with(h.host, '.' || r.host)) AND starts_with(h.path, r.path))
SELECT h.page_id, h.host, h.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM hosts h LEFT JOIN fits f ON f.page_id = h.page_id AND f.place = 1
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _folders(path: Column) -> Column:
    """Slashes in a path: so many folders lead it, each ending in one."""
    return F.char_length(path) - F.char_length(F.replace(path, F.lit("/"), F.lit("")))


def _leading(path: Column, folders: Column) -> Column:
    return F.when(folders > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), folders), F.lit("/"))).otherwise("")


def with_expressions(urls: DataFrame, labels: int, folders: tuple[int, int]) -> DataFrame:
    """A row for each of a URL's domains of at most ``labels`` labels and each of its paths led by ``folders`` (least, most) folders."""
    names = F.split("host", r"\.")
    return (urls.withColumn("__from", F.explode(F.sequence(F.greatest(F.lit(1), F.size(names) - (labels - 1)), F.size(names))))
            .withColumn("__domain", F.array_join(F.slice(names, F.col("__from"), labels), "."))
            .withColumn("__folders", F.explode(F.filter(F.sequence(F.lit(folders[0]), F.lit(folders[1])), lambda n: n <= _folders(F.col("path")))))
            .withColumn("digest", F.sha2(F.concat("__domain", _leading(F.col("path"), F.col("__folders"))), 256))
            .drop("__from", "__domain", "__folders"))


def judge_urls(rows: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` has ``verdict``, ``host`` and ``path``.  ``rule`` is host and path of
    the longest rule that fits, or null, in which case the verdict is ``default``.
    Of equally long rules the one with the longer host wins, then the least verdict
    that isn't the default.  Rules with a null are ignored.  A null URL, or one
    without ``://``, has an empty host and path, which no rule covers.  Columns of
    the same names are replaced; repeated rows stay.  Each distinct URL is judged once.
    """
    rules = (rules.select("verdict", F.translate("host", _CAPITALS, _SMALL).alias("rule_host"), F.col("path").alias("rule_path"))
             .where("verdict is not null and rule_host > '' and rule_path is not null").distinct())
    widest = rules.agg(F.max(_labels(F.col("rule_host"))), F.min(_folders(F.col("rule_path"))), F.max(_folders(F.col("rule_path")))).first()
    keep = [c for c in rows.columns if c not in ("host", "path", "rule", "verdict")]
    rows = rows.select(*keep, url_host(F.col(url)).alias("__host"), url_path(F.col(url)).alias("__path"))
    if widest[0] is None:
        return rows.withColumnsRenamed({"__host": "host", "__path": "path"}).withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    digest = F.sha2(F.concat("rule_host", _leading(F.col("rule_path"), _folders(F.col("rule_path")))), 256)
    keys = rules.select("*", digest.alias("rule_digest"), F.left(digest, F.lit(KEY_DIGITS)).alias("key"))
    urls = rows.select(F.col("__host").alias("host"), F.col("__path").alias("path")).where("host > ''").distinct()
    met = (with_expressions(urls, widest[0], (widest[1], widest[2]))
           .withColumn("key", F.left("digest", F.lit(KEY_DIGITS))).join(keys, "key")
           .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    rank = F.struct(F.char_length(F.concat("rule_host", "rule_path")), F.char_length("rule_host"),
                    F.col("verdict") != default, F.col("rule_host"), F.col("verdict"))
    # Stored first, so that Spark can split a URL or an empty host that very many rows have.
    judged = store(met.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("__best")), "url-verdicts")
    judged = judged.withColumnsRenamed({"host": "__host", "path": "__path"})
    return rows.join(judged, ["__host", "__path"], "left").select(
        *keep, F.col("__host").alias("host"), F.col("__path").alias("path"),
        F.col("__best.rule").alias("rule"), F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page of ``pages`` may be used, by :data:`PAGE_RULES`: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
