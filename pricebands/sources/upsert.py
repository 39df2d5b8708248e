"""A current-state table keyed by ``row_id``, merged batch by batch.

The table is a folder of whole versions (``version=N``) and of batches that came
after them (``changes=N``). Readers take the latest row per ``row_id`` of the
highest whole version and the changes since. A merge only adds its batch, until
the changes outweigh the whole version; then the next one is whole again. So the
cost of all merges grows with the rows delivered, not with rows times batches.

Because "latest ``loaded_at`` wins" is associative, commutative and idempotent,
the result does not depend on delivery order or batching, and replaying a batch
changes nothing. A merge that stopped half-way leaves an unfinished folder that
the next merge of that version overwrites.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pricebands.sources.tables import latest_per_key

_FOLDER = re.compile(r"^(version|changes)=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _finished(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of each finished merge by its version, in order."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        m = _FOLDER.match(st.getPath().getName())
        if m and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            out[int(m.group(2))] = f"{table_dir}/{m.group(0)}"
    return dict(sorted(out.items()))


def finished_versions(spark: SparkSession, table_dir: str) -> list[int]:
    return list(_finished(spark, table_dir))


def _in_force(folders: dict[int, str], version: int | None) -> list[str]:
    """The last whole version up to ``version`` and the changes after it."""
    paths = [path for v, path in folders.items() if version is None or v <= version]
    whole = [i for i, path in enumerate(paths) if path.rsplit("/", 1)[1].startswith("version=")]
    return paths[whole[-1]:] if whole else paths


def delivered(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame | None:
    """The rows that the table as of ``version`` is made of, replaced ones among them."""
    paths = _in_force(_finished(spark, table_dir), version)
    return spark.read.parquet(*paths) if paths else None


def read_current(spark: SparkSession, table_dir: str, key: str = "row_id", order: str = "loaded_at") -> DataFrame | None:
    """The latest version of the table, or None before the first merge."""
    paths = _in_force(_finished(spark, table_dir), None)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    return latest_per_key(rows, key, order) if len(paths) > 1 else rows


def read_matching(spark: SparkSession, table_dir: str, wanted: DataFrame, version: int, columns: list[str],
                  key: str = "row_id", order: str = "loaded_at") -> DataFrame:
    """``columns`` of the current rows as of ``version`` that agree with a row of ``wanted`` in all its columns."""
    whole, *changes = _in_force(_finished(spark, table_dir), version)
    # Whatever replaces a row of the whole version is among the changes, so its other rows can go at once.
    rows = spark.read.parquet(whole).select(*columns).join(wanted, wanted.columns, "left_semi")
    if not changes:
        return rows
    rows = rows.unionByName(spark.read.parquet(*changes).select(*columns))
    return latest_per_key(rows, key, order).join(wanted, wanted.columns, "left_semi")


def _bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame, version: int | None = None,
                key: str = "row_id", order: str = "loaded_at") -> int:
    """Merges ``batch`` into the table and returns the version written.

    ``version`` names the version to write (a streaming batch id plus one);
    if that version already finished, the batch was merged before and nothing
    is done. The batch is added to what had finished below that version.
    """
    folders = _finished(spark, table_dir)
    if version is None:
        version = max(folders, default=0) + 1
    if version in folders:
        return version
    whole, *changes = _in_force(folders, version) or [None]
    if whole and sum(_bytes(spark, c) for c in changes) <= _bytes(spark, whole):
        columns = spark.read.parquet(whole).columns
        batch.select(*columns).write.mode("overwrite").parquet(f"{table_dir}/changes={version}")
        return version
    if whole:
        base = spark.read.parquet(whole, *changes)
        batch = base.unionByName(batch.select(*base.columns))
    latest_per_key(batch, key, order).write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    return version
