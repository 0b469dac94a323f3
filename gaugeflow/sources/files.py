"""Single files on the storage that Spark reads from, whatever kind it is."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from gaugeflow.session import setting


def _opened(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, in order; a folder that does not exist holds nothing."""
    system, location = _opened(spark, folder)
    return sorted(found.getPath().getName() for found in system.listStatus(location)) if system.exists(location) else []


def files_in_folders(spark: SparkSession, parent: str) -> list[tuple[str, str]]:
    """Folder and file name of every file in the folders of ``parent``; Spark lists many folders at once."""
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism)):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(parent)
    return sorted(tuple(row["path"].rsplit("/", 2)[1:]) for row in found.select("path").collect())


def replace_all(spark: SparkSession, renames: list[tuple[str, str]]) -> None:
    """Rename files, many at a time, each in one step and in place of its target if there is one."""
    if not renames:
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    system, _ = _opened(spark, renames[0][1])
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    with ThreadPoolExecutor(16) as pool:
        for _ in pool.map(lambda pair: context.rename(hadoop.Path(pair[0]), hadoop.Path(pair[1]), how), renames):
            pass


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file's content."""
    system, location = _opened(spark, path)
    stream = system.open(location)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@contextmanager
def draft_folder(spark: SparkSession, parent: str):
    """A name for a new folder in ``parent`` that readers skip; what is left in it at the end is removed."""
    path = f"{parent}/_draft-{uuid.uuid4().hex}"
    system, location = _opened(spark, path)
    try:
        yield path
    finally:
        system.delete(location, True)


def create(spark: SparkSession, path: str, fill) -> bool:
    """Make a file that appears with its whole content; False, and no change, if it exists already.

    ``fill`` writes the content to a stream, under a name of its own until it is complete.
    """
    system, location = _opened(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(location.getParent(), f".{uuid.uuid4().hex}")
    stream = system.create(draft)
    try:
        fill(stream)
    finally:
        stream.close()
    if system.exists(location) or not system.rename(draft, location):
        system.delete(draft, False)
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a text file (see ``create``)."""
    return create(spark, path, lambda stream: stream.write(bytearray(text.encode())))


def download(spark: SparkSession, url: str, path: str, timeout_s: int = 120) -> None:
    """Copy what a web address returns to a file, piece by piece; an HTTP error status is an error."""
    connection = spark._jvm.java.net.URL(url).openConnection()
    connection.setConnectTimeout(timeout_s * 1000)
    connection.setReadTimeout(timeout_s * 1000)
    source = connection.getInputStream()
    try:
        if not create(spark, path, lambda stream: spark._jvm.org.apache.commons.io.IOUtils.copyLarge(source, stream)):
            raise FileExistsError(path)
    finally:
        source.close()
