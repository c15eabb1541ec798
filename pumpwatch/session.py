"""Spark session settings and the shared working folder.

Jobs that persist intermediate tables, models or stream checkpoints write
under the folder named by ``spark.checkpoint.dir``; on a cluster that is a
shared file system every executor can reach. The setting is read from the
running session and never invented by the library.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: AQE re-plans shuffles at run time,
# timestamps are UTC instants, Arrow carries pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # let Spark remove checkpoint files of frames that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pumpwatch", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted tables, models and checkpoints."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on a file system all executors share"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


# Small files (metadata, labels) and version discovery go through the Hadoop FileSystem
# of the session, so the shared folder may be local, HDFS or an object store.
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_stamp(spark: SparkSession, path: str) -> str | None:
    """'<length>|<modification time>' of a file or folder, None when absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return f"{st.getLen()}|{st.getModificationTime()}"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isFile()]


def publish_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text``, whole or not at all; False if it exists already.

    Of several writers at the same time exactly one succeeds. The text is written under a
    name that readers skip, and then gets its own name in one step that never replaces a file.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_text_file(spark, draft, text)
    fs, source = _fs(spark, draft)
    if fs.getUri().getScheme() == "file":
        # a local rename would replace the file, a link never does
        try:
            os.link(source.toUri().getPath(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath())
            done = True
        except FileExistsError:
            done = False
        fs.delete(source, False)
        return done
    done = bool(fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)))
    if not done:
        fs.delete(source, False)
    return done


def modified_at(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file (never replaces an existing one)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
