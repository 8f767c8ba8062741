"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# File systems with atomic directory renames. Object stores move a directory one file at a time.
ATOMIC_SCHEMES = ("file", "hdfs", "viewfs")


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URL."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URL of a path, which resolves the same way on every node."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def require_input_exists(spark: SparkSession, pattern: str) -> None:
    fs, hadoop_path = resolve_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{pattern} does not exist")


def overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether the paths are equal or one is nested under the other."""
    resolved = (resolve_path(spark, path) for path in (one, other))
    shorter, longer = sorted(
        (f"{fs.makeQualified(hadoop_path)}/" for fs, hadoop_path in resolved), key=len
    )
    return longer.startswith(shorter)


def sibling_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the path of ``name`` in the parent directory of ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return f"{fs.makeQualified(hadoop_path).getParent().toString().rstrip('/')}/{name}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not exist."""
    (fs, source_path), (_, target_path) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists, so {source} stays where it is")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def supports_atomic_rename(spark: SparkSession, path: str) -> bool:
    return qualify_path(spark, path).partition(":")[0] in ATOMIC_SCHEMES


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move the contents of ``source`` into ``target``, skipping files that already exist there."""
    for name in list_child_names(spark, source):
        if not exists(spark, f"{target}/{name}"):
            move(spark, f"{source}/{name}", f"{target}/{name}")
        elif is_directory(spark, f"{source}/{name}"):
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, which indicates a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def count_files(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly under a folder; none if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to ``path``, which must not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_finished(spark: SparkSession, folder: str) -> None:
    touch(spark, f"{folder}/{SUCCESS_MARKER}")
