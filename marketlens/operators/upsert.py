"""Keyed upserts into a Parquet table without a transactional table format.

The table is split by a hash bucket of its key, and an upsert rewrites only the
buckets it touches. Every bucket has two places; new contents go to the one not
in use, and a small manifest then says which place each bucket has now. Readers
follow the manifest, so they see a whole upsert or none of it, and an upsert
that stopped midway can simply be repeated. The manifest also keeps the number
of buckets, which stays what it was when the table was made, and the last merged
batch, for updates that must not be merged twice.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.tables import discard, materialize

BUCKET = "_bucket"
# Session setting for the number of hash buckets of new tables.
BUCKETS_CONF = "marketlens.upsert.buckets"
DEFAULT_BUCKETS = 16
_MANIFEST = "version long, buckets int, schema string, places map<int, int>, batch long"


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))


def _exists(spark: SparkSession, path: str) -> bool:
    """Parquet data has been written at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def _manifest(spark: SparkSession, path: str) -> Row | None:
    """The newest complete manifest of the table; there are two at most."""
    try:
        rows = spark.read.schema(_MANIFEST).parquet(f"{path.rstrip('/')}/manifest").collect()
    except AnalysisException:
        return None
    return max(rows, key=lambda r: r.version, default=None)


def table_buckets(spark: SparkSession, path: str, buckets: int | None = None) -> int:
    """Buckets of the table at ``path``, or what a new one would get: ``buckets`` or the session setting."""
    manifest = _manifest(spark, path)
    return manifest.buckets if manifest else buckets or bucket_count(spark)


def has_table(spark: SparkSession, path: str) -> bool:
    """An upserted table exists at ``path``."""
    return _manifest(spark, path) is not None


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))


def _read(spark: SparkSession, path: str, manifest: Row, buckets: Sequence[int]) -> DataFrame:
    schema = StructType.fromJson(json.loads(manifest.schema))
    folders = [f"{path.rstrip('/')}/place{manifest.places[b]}/{BUCKET}={b}" for b in buckets if b in manifest.places]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows after the last complete upsert."""
    manifest = _manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"no upserted table at {path}")
    return _read(spark, path, manifest, sorted(manifest.places))


def merged_batch(spark: SparkSession, path: str) -> int | None:
    """The last batch that was merged into the table with its number."""
    manifest = _manifest(spark, path)
    return manifest and manifest.batch


def read_keys(path: str, keys: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """The table's rows with one of the distinct ``keys``, read from their buckets alone.

    ``keys`` holds the columns that the table is upserted by; NULLs match each
    other. Without a table, the result is empty and has the columns of ``like``.
    """
    spark = keys.sparkSession
    manifest = _manifest(spark, path)
    if manifest is None:
        if like is None:
            raise FileNotFoundError(f"no upserted table at {path}")
        return spark.createDataFrame([], like.schema)
    buckets = [r[0] for r in with_bucket(keys, keys.columns, manifest.buckets).select(BUCKET).distinct().collect()]
    same = [F.col(f"_o.{k}").eqNullSafe(F.col(f"_k.{k}")) for k in keys.columns]
    return _read(spark, path, manifest, sorted(buckets)).alias("_o").join(keys.alias("_k"), same, "left_semi")


def upsert_by_key(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    buckets: int | None = None,
    delete_keys: DataFrame | None = None,
    batch: int | None = None,
) -> None:
    """Replace rows of ``path`` whose ``keys`` occur in ``updates``; add new keys.

    ``buckets`` (or the session setting) counts when the table is made and is
    ignored afterwards. Keys compare NULL-safely. ``delete_keys`` (key columns
    only) removes further keys without replacement. All rows of a key are
    replaced together, so a key may hold several rows. With ``batch``, an upsert
    is left out when that batch or a later one has been merged.
    """
    spark, keys, base = updates.sparkSession, list(keys), path.rstrip("/")
    manifest = _manifest(spark, path)
    last = manifest.batch if manifest else None
    if batch is not None and last is not None and last >= batch:
        return
    count = manifest.buckets if manifest else buckets or bucket_count(spark)
    # compute the update once; every later step reads the stored copy
    new = materialize(with_bucket(updates, keys, count))
    gone = new.select(*keys, BUCKET)
    if delete_keys is not None:
        gone = gone.unionByName(with_bucket(delete_keys.select(*keys), keys, count))
        gone = materialize(gone.distinct())
    touched = sorted(r[0] for r in gone.select(BUCKET).distinct().collect())  # at most `count`
    renewed = {r[0] for r in new.select(BUCKET).distinct().collect()}
    places = dict(manifest.places) if manifest else {}
    moves = {b: 1 - places.get(b, 1) for b in touched}
    for place in (0, 1):
        own = [b for b in touched if moves[b] == place]
        if not own:
            continue
        merged = new.filter(F.col(BUCKET).isin(own))
        if manifest:
            old = with_bucket(_read(spark, path, manifest, own), keys, count).alias("_o")
            cond = [F.col(f"_o.{k}").eqNullSafe(F.col(f"_g.{k}")) for k in keys]
            merged = old.join(gone.alias("_g"), cond, "left_anti").unionByName(merged)
        (
            merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET).parquet(f"{base}/place{place}")
        )
        # only buckets without new rows can be empty now
        unsure = [b for b in own if b not in renewed]
        kept = {r[0] for r in merged.filter(F.col(BUCKET).isin(unsure)).select(BUCKET).distinct().collect()} if unsure else set()
        for b in own:
            places.pop(b, None)
            if b in renewed | kept:
                places[b] = place
    version = manifest.version + 1 if manifest else 0
    row = (version, count, new.drop(BUCKET).schema.json(), places, last if batch is None else batch)
    (
        spark.createDataFrame([row], _MANIFEST).coalesce(1).write.mode("overwrite")
        .parquet(f"{base}/manifest/place={version % 2}")
    )
    discard(new)
    if delete_keys is not None:
        discard(gone)
