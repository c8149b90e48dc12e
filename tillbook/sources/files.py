"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, class_name)


class FileStore:
    """Wraps the Hadoop file system that contains `root`. Does not support deletes."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = get_java_class(spark, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """List the directory's entry names in sorted order, skipping empty and hidden files as Spark does."""
        return sorted(self._visible_names(directory))

    def any_name(self, directory: str) -> str | None:
        """Return any one of `names` without iterating over the whole directory, or None if there are none."""
        return next(self._visible_names(directory), None)

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, stripping any byte order mark."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        raw_stream = self._system.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            reader = get_java_class(self._spark, "java.io.InputStreamReader")(
                stream, "UTF-8"
            )
            line = get_java_class(self._spark, "java.io.BufferedReader")(
                reader
            ).readLine()
        return (line or "").removeprefix("\N{BYTE ORDER MARK}")

    def write_line(self, path: str, line: str) -> None:
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(f"{line}\n".encode())

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def _visible_names(self, directory: str) -> Iterator[str]:
        if not self.exists(directory):
            return
        for entry in self._system.listStatus(self._path(directory)):
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")) and (
                entry.getLen() or entry.isDirectory()
            ):
                yield name

    @cached_property
    def _codecs(self) -> JavaObject:
        return get_java_class(
            self._spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
