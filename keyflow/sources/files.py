"""File-system helpers over Hadoop's FileSystem API, plus the shared work folder.

Everything here goes through the Hadoop client of the running session, so
paths may be local, HDFS or object-store URIs alike.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "keyflow"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, refusing to replace an existing one."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs(spark, source)
    return bool(fs.rename(src, _jvm_path(spark, target)))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names a folder every executor can reach; local sessions that
    name none get a fresh temporary folder, which is then set as the
    session's checkpoint folder too.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run's tables and checkpoints."""
    return f"{work_root(spark)}/{WORK_SUBDIR}/{purpose}-{uuid.uuid4().hex[:12]}"


def exact_file_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``.

    The file stream source wants a directory or a glob; a single file is
    turned into a one-match glob by bracketing its last character.
    """
    if not path or path[-1] in "/]*?}":
        return path
    return f"{path[:-1]}[{path[-1]}]"
