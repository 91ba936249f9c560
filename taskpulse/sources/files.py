"""Small files of state, such as manifests and totals, on whatever file system a path names."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _system(spark: SparkSession, path: str):
    """A path and the file system that it lies on."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(found), system


def exists(spark: SparkSession, path: str) -> bool:
    found, system = _system(spark, path)
    return system.exists(found)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it is missing."""
    found, system = _system(spark, folder)
    return [f.getPath().getName() for f in system.listStatus(found)] if system.exists(found) else []


def read_text(spark: SparkSession, path: str) -> str:
    found, system = _system(spark, path)
    stream = system.open(found)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def put_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> bool:
    """Write a file that readers see whole or not at all; false if it is there already and not to be replaced."""
    final, system = _system(spark, path)
    fs = spark._jvm.org.apache.hadoop.fs
    draft = fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    out = system.create(draft, False)
    try:
        out.write(text.encode())
    finally:
        out.close()
    rename = getattr(fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    try:
        fs.FileContext.getFileContext(final.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, final, how)
    except Py4JJavaError as error:
        system.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True
