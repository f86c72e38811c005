"""Small commit markers on the cluster file system.

A job that writes in steps (monthly batches, stream micro-batches) writes
each step into a fresh folder and then a marker naming it; only marked
folders count. A crash between the two leaves an unmarked folder that is
never read, so no step is lost or counted twice and nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from cinemetry.sources.keyed import _fs


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding one line of text; fails if it already holds one.

    The text is written under another name first, so a marker is there whole
    or not at all. An empty file in its place counts as no marker.
    """
    if read_marker(spark, path) is not None:
        raise FileExistsError(path)
    fs, p = _fs(spark, path)
    found_empty = fs.exists(p)
    folder, name = path.rsplit("/", 1)
    _, written = _fs(spark, path if found_empty else f"{folder}/_{name}-{uuid.uuid4().hex[:12]}")
    out = fs.create(written, found_empty)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not found_empty and not fs.rename(written, p):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def list_markers(spark: SparkSession, folder: str) -> dict[str, str]:
    """All markers in ``folder``: name -> text."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    found = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            text = read_marker(spark, f"{folder.rstrip('/')}/{name}")
            if text is not None:
                found[name] = text
    return found
