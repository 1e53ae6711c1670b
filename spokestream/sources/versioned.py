"""Tables kept as numbered versions under one root folder.

Every write goes to a new folder ``v=<number>-<source>-<unique id>`` and is committed by
Spark's ``_SUCCESS`` marker; nothing is overwritten or deleted.  Numbers grow by one from
whichever write came before, a batch job's or a stream's, so readers, who take the
newest committed version, always see the last write.  ``source`` names the query and the
micro-batch that a version comes from; a batch that is replayed finds its version and
writes nothing.  Removing old versions is left to the table's retention policy.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _parse(name: str):
    if not name.startswith("v="):
        return None
    head = name[2:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, path) of every committed version, oldest first."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        v = _parse(st.getPath().getName())
        if st.isDirectory() and v is not None:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append((v, st.getModificationTime(), st.getPath().toString()))
    return [(v, p) for v, _, p in sorted(out)]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted({v for v, _ in committed(spark, root)})


def latest_before(spark: SparkSession, root: str, version: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, root) if version is None or v < version]
    return vs[-1] if vs else None


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version."""
    rows = committed(spark, root)
    return rows[-1][1] if rows else None


def batch_source(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of the query that keeps its state in ``checkpoint``."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}.{batch_id}"


def written(spark: SparkSession, root: str, source) -> str | None:
    """Folder of the version that a source has committed, if any."""
    return next((p for _, p in committed(spark, root) if p.rsplit("/", 1)[-1].split("-")[1] == str(source)), None)


def written_at(spark: SparkSession, folder: str) -> float:
    """When a version was committed, in epoch seconds."""
    files, path, _ = _fs(spark, f"{folder}/_SUCCESS")
    return files.getFileStatus(path).getModificationTime() / 1000


def write(spark: SparkSession, writer: DataFrameWriter, root: str, source="", fmt: str = "parquet") -> str:
    """Save with ``writer`` as the next version and return its folder; a source that has
    committed a version already writes nothing."""
    done = written(spark, root, source) if source != "" else None
    if done is None:
        number = (latest_before(spark, root) or 0) + 1
        done = f"{root.rstrip('/')}/v={number}-{source}-{uuid.uuid4().hex[:12]}"
        writer.mode("errorifexists").format(fmt).save(done)
    return done


def publish_staged(spark: SparkSession, staged: str, root: str) -> str:
    """Make a folder that is written whole the next version."""
    files, path, jvm = _fs(spark, staged)
    done = f"{root.rstrip('/')}/v={(latest_before(spark, root) or 0) + 1}--{uuid.uuid4().hex[:12]}"
    if not files.rename(path, jvm.org.apache.hadoop.fs.Path(done)):
        raise OSError(f"{staged} could not be published as {done}")
    return done


def drop_staged(spark: SparkSession, staged: str) -> None:
    """Remove a folder that the caller has just written and won't publish."""
    files, path, _ = _fs(spark, staged)
    files.delete(path, True)


def write_version(df: DataFrame, root: str, source="") -> str:
    return write(df.sparkSession, df.write, root, source)


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    p = latest_path(spark, root)
    if p is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(p)


def superseded(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Folders a retention job may remove: every committed version except the
    newest ``keep`` versions (all attempts of a kept version are kept).  The
    library itself never deletes; this only lists."""
    rows = committed(spark, root)
    kept = set(sorted({v for v, _ in rows})[-keep:]) if keep > 0 else set()
    return [p for v, p in rows if v not in kept]
