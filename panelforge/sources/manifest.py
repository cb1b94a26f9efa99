"""File manifests: which files lie under a landing root.

The listing is a Spark scan of the ``binaryFile`` source without its
``content`` column, so file bytes are never read and the listing itself is
distributed over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file_path string, file_name string, extension string, size bigint"


def file_manifest(spark: SparkSession, root: str, extensions: Sequence[str]) -> DataFrame:
    """Non-empty files under ``root`` (any depth) whose lower-cased name ends in
    one of ``extensions`` (compared lower-cased).

    Columns: path relative to ``root``, file name, the matched extension as
    given (the first that matches), size in bytes.  Names starting with ``_``
    or ``.`` are skipped; a missing or unreadable root gives no rows.
    """
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(root).select("path", "length"))
        files.schema  # resolve now so a missing root is caught here
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    match = None
    for ext in extensions:
        cond = F.lower(name).endswith(ext.lower())
        match = F.when(cond, F.lit(ext)) if match is None else match.when(cond, F.lit(ext))
    # Spark reports paths as URIs; the root may be given with or without a scheme.
    base = root.rstrip("/")
    base_path = base.split(":", 1)[1] if base.startswith("file:") else base
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _quote_regex(base_path) + "/", "")
    out = files.select(rel.alias("file_path"), name.alias("file_name"),
                       (match if match is not None else F.lit(None).cast("string")).alias("extension"),
                       F.col("length").cast("bigint").alias("size"))
    return out.where(F.col("extension").isNotNull() & (F.col("size") > 0)
                     & ~F.col("file_name").startswith("_") & ~F.col("file_name").startswith("."))


def _quote_regex(text: str) -> str:
    import re
    return re.escape(text)


def reads_to_the_end(content: bytes) -> bool:
    """Whether a gzip file is complete: each of its members unpacks up to a matching checksum."""
    rest = content
    while rest:
        member = zlib.decompressobj(31)
        try:
            while rest and not member.eof:
                member.decompress(rest, 1 << 20)  # in small steps, so that memory doesn't follow the unpacked size
                rest = member.unused_data if member.eof else member.unconsumed_tail
        except zlib.error:
            return False
        if not member.eof:
            return False
    return bool(content)


def damaged_files(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Those of ``files``, given as URIs, that aren't complete gzip files.

    Tasks unpack one file after the other; only names come to the driver.
    """
    if not files:
        return []
    whole = F.arrow_udf(lambda content: pa.array([reads_to_the_end(x.as_py()) for x in content], pa.bool_()), "boolean")
    found = spark.read.format("binaryFile").load([unquote(f) for f in files])
    return sorted(r[0] for r in found.select(F.col("_metadata.file_path").alias("file"), whole("content").alias("whole"))
                  .where("not whole").select("file").collect())


def feed_files(spark: SparkSession, source: str, glob: str) -> set[str]:
    """URIs of the files under ``source`` whose names match ``glob``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(source)
    return {r[0] for r in found.select("_metadata.file_path").collect()}
