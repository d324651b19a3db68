"""Tables merged by key, in hash buckets of which a merge rewrites only those it touches.

Rows lie in ``rows/<commit>/_bucket=<b>`` below the table's root.  A manifest with one small row
per bucket names the folder that holds it now; it is itself a versioned table, so a merge counts
once its manifest is committed, and a merge that fails half-way is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import versioned

_BUCKET = "_bucket"
_MANIFEST = "bucket int, folder string"


class KeyedTable:
    """The table at ``root``, in which ``merge`` replaces all rows of some keys.

    ``buckets`` counts when the table is first written and stays; choose it so that a bucket of
    the full table is a file of a few hundred megabytes.  Readers of the ``keep`` versions before
    the current one may finish; older buckets are removed if this object wrote them, while those
    of earlier runs stay.
    """

    def __init__(self, root: str, schema: T.StructType, keys: list[str], buckets: int = 32, keep: int = 2):
        self.root, self.schema, self.keys = root.rstrip("/"), schema, keys
        self.buckets, self.keep = buckets, keep
        self._written: set[str] = set()
        self._replaced: list[list[str]] = []

    def exists(self, spark: SparkSession) -> bool:
        return versioned.current_version(spark, f"{self.root}/manifest") is not None

    def folders(self, spark: SparkSession) -> dict[int, str | None]:
        """The folder below ``root`` of every bucket, None for an empty one."""
        manifest = versioned.read_current(spark, f"{self.root}/manifest")
        if manifest is None:
            return dict.fromkeys(range(self.buckets))
        return {r.bucket: r.folder for r in manifest.collect()}

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as last committed; without rows if nothing was."""
        return self._read(spark, self.folders(spark).values())

    def _read(self, spark: SparkSession, folders) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders if folder]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def merge(self, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace the rows of the ``touched`` keys (default: those of ``rows``) by ``rows``.

        A touched key without a row in ``rows`` is removed; a null key is a key like others.
        ``rows`` may hold touched keys only.  Merging the same rows twice gives the same table,
        so a replayed micro-batch is harmless.
        """
        spark = rows.sparkSession
        folders = self.folders(spark)
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        changed = (rows if touched is None else touched).select(
            *[F.col(k).cast(self.schema[k].dataType).alias(f"_{k}") for k in self.keys]).distinct()
        hit = [r[0] for r in changed.select(self._bucket(len(folders), "_")).distinct().collect()]
        if not hit:
            return

        old = self._read(spark, [folders[b] for b in hit])
        same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
        merged = old.join(changed, same_key, "left_anti").unionByName(rows)
        target = f"rows/{uuid.uuid4().hex}"
        (merged.withColumn(_BUCKET, self._bucket(len(folders))).repartition(_BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.root}/{target}"))

        filled = versioned.subfolders(spark, f"{self.root}/{target}")
        now = {b: f"{target}/{_BUCKET}={b}" if f"{_BUCKET}={b}" in filled else None for b in hit}
        manifest = spark.createDataFrame([*(folders | now).items()], _MANIFEST).coalesce(1)
        version = versioned.write_version(manifest, f"{self.root}/manifest")
        self._forget(spark, [f"{self.root}/{folders[b]}" for b in hit if folders[b]])
        self._written |= {f"{self.root}/{folder}" for folder in now.values() if folder} | {version}
        self._replaced[-1].append(version)  # outdated by the next merge, removed with this one's buckets

    def _bucket(self, count: int, prefix: str = ""):
        return F.pmod(F.xxhash64(*[prefix + k for k in self.keys]), F.lit(count)).cast("int").alias(_BUCKET)

    def _forget(self, spark: SparkSession, replaced: list[str]) -> None:
        """Remove what this object wrote and replaced ``keep`` merges ago."""
        self._replaced.append([path for path in replaced if path in self._written])
        while len(self._replaced) > self.keep:
            for path in self._replaced.pop(0):
                versioned.remove_folder(spark, path)
                self._written.discard(path)
