"""File utilities built on the Hadoop FileSystem API, for any file system that Spark supports."""

from pyspark.sql import SparkSession

_FINISHED_MARKER = "_FINISHED"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return any one data file that Spark would read from a file, directory or glob, or None if there is none."""
    fs, hadoop_path = resolve_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or []:
        if status.isFile():
            return status.getPath().toString()
        directory = status.getPath().toString()
        listing = fs.listFiles(status.getPath(), True)
        while listing.hasNext():
            path = listing.next().getPath().toString()
            if not any(
                part.startswith(("_", "."))
                for part in path[len(directory) :].split("/")
            ):
                return path
    return None


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read a small file in full, or the first `max_bytes` bytes of a file of any size."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if max_bytes is None else stream.readNBytes(max_bytes)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target path must not already exist."""
    fs, source_path = resolve_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` unless the path is unused or contains only part files from a previous write.

    Spark clears a directory when overwriting it, so a mistyped output path could otherwise delete unrelated data.
    """
    fs, hadoop_path = resolve_path(spark, path)
    unexpected_paths = [
        entry
        for entry in glob(spark, f"{path}/[!_.]*")
        if not entry.rpartition("/")[2].startswith("part-")
    ]
    if unexpected_paths or fs.isFile(hadoop_path):
        raise FileExistsError(
            f"will not replace {path}: {(unexpected_paths or [path])[0]} is not earlier output"
        )


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write a completion marker to a fully written directory. Overwriting the directory removes the marker."""
    write_text(spark, f"{directory}/{_FINISHED_MARKER}", "")


def is_finished(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{_FINISHED_MARKER}")


def list_finished_partitions(
    spark: SparkSession, directory: str, key: str
) -> list[str]:
    """Return the values of the `<key>=<value>` partitions directly under `directory` that have a completion marker."""
    markers = glob(spark, f"{directory}/{key}=*/{_FINISHED_MARKER}")
    return [marker.split("/")[-2].partition("=")[2] for marker in markers]
