"""Helpers for folders and small text files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}

# Writer options for many small files. On a mounted file system, Hadoop would otherwise write a checksum file
# and spawn a process to set permissions for each one. Other storage backends ignore these options.
SMALL_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified PyArrow URI, for tasks that write files directly."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return with_arrow_scheme(
        file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def with_arrow_scheme(uri: str) -> str:
    """Convert a Hadoop URI to the equivalent PyArrow scheme. Raise ``ValueError`` if the scheme is unsupported."""
    scheme, rest = uri.split(":", 1)
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"Tasks cannot write files to {uri}; use one of the schemes {', '.join(ARROW_SCHEMES)}."
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def remove_empty_folder(spark: SparkSession, folder: str) -> None:
    """Delete an empty folder that the caller just created. Fails if the folder is not empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, False)


def remove_folder_recursive(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
