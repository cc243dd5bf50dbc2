"""File and path helpers for any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as reported by Spark."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def uri_to_path(uri: str) -> str:
    """Convert a percent-encoded URI reported by Spark to a path that Spark readers accept."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, in the same format as `uri_to_path`."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return uri_to_path(fs.makeQualified(hadoop_path).toUri().toString())


def resolve_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` and resolve mount points for `get_arrow_fs_and_path`. Raise if it is missing."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return uri_to_path(fs.resolvePath(hadoop_path).toUri().toString())


def get_arrow_fs_and_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a `resolve_path` result, for use in Python tasks."""
    scheme, _, rest = path.partition("://")
    host, _, relative_path = rest.partition("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/{quote(relative_path)}"
    )


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last file in sort order that matches a glob pattern, or None."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
