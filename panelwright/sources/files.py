"""Small-file I/O and directory listing on any file system Spark is configured for."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException, NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MAX_SMALL_FILE_BYTES = 512 * 2**20


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    # Concatenate the paths in the JVM, since one Py4J call per entry would dominate large listings.
    statuses = filesystem.listStatus(path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a file that is small enough to ship to every task, such as a model."""
    filesystem, path = resolve_hadoop_path(spark, location)
    size = filesystem.getFileStatus(path).getLen()
    if size > MAX_SMALL_FILE_BYTES:
        raise ValueError(
            f"{location} has {size} bytes; the limit is {MAX_SMALL_FILE_BYTES}"
        )
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    write_bytes(spark, location, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, location: str) -> Any:
    return json.loads(read_bytes(spark, location))


def create_empty_dir(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its URI for ``task_file``. Raise if it is not empty."""
    if list_dir(spark, folder):
        raise FileExistsError(f"The folder {folder} is not empty")
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def tasks_can_open(spark: SparkSession, location: str) -> bool:
    """Return whether Arrow, which ``task_file`` uses, supports the file system of ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    try:
        FileSystem.from_uri(filesystem.makeQualified(path).toUri().toASCIIString())
    except (ArrowException, OSError):
        return False
    return True


@contextmanager
def task_file(folder_uri: str, name: str) -> Iterator[NativeFile]:
    """Write a file with a custom name from within a task, which Spark's writers do not support.

    Data goes to a hidden temporary file that is renamed on success, so a task retry overwrites the
    earlier output. Subdirectories in ``name`` are created as needed.
    """
    filesystem, folder = FileSystem.from_uri(folder_uri)
    if "/" in name:
        folder, _, name = f"{folder}/{name}".rpartition("/")
        filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")
