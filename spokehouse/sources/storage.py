"""Small file-system operations through the cluster's Hadoop FileSystem.

Used only for metadata: listing a directory, existence tests, removing a
job's own intermediate tables and writing or reading a small JSON pointer
atomically (write a temporary file, then rename). Table data always goes through Spark's own readers and writers.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


#: Local file systems check for an existing file before they rename, so jobs of one process take turns.
_renaming = threading.Lock()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_json_atomic(spark: SparkSession, path: str, payload: dict) -> None:
    """Write ``payload`` to ``path`` so readers see all of it or nothing."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def write_json_new(spark: SparkSession, path: str, payload: dict) -> bool:
    """Like :func:`write_json_atomic`, but False, without a change, if ``path`` exists already."""
    sc = spark.sparkContext
    fs_package = sc._jvm.org.apache.hadoop.fs
    tmp = f"{path.rsplit('/', 1)[0]}/.new-{uuid.uuid4().hex}"
    write_json_atomic(spark, tmp, payload)
    fs, source = _fs(spark, tmp)
    context = fs_package.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        with _renaming:
            context.rename(source, fs_package.Path(path), sc._gateway.new_array(fs_package.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        fs.delete(source, False)  # the file written above
        return False
    return True


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def file_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of each data file at or under ``path``; hidden files are left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    root = fs.getFileStatus(p).getPath().toString()
    it = fs.listFiles(p, True)
    versions = {}
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()
        if not any(part[:1] in ("_", ".") and "=" not in part for part in name[len(root):].split("/") if part):
            versions[name] = f"{st.getLen()}:{st.getModificationTime()}"
    return versions


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A content fingerprint of files: their paths, sizes and modification times."""
    import hashlib

    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:absent".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:20]
