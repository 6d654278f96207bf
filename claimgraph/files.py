"""Helpers for marker files and small text files on any file system accessible to the Spark session."""

from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: "AnyPath"):
        self.spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or a descendant of it."""
        return f"{other}/".startswith(f"{self}/")

    def check_replaceable(self, expected_glob: str) -> None:
        """Guard against overwriting a mistyped path: raise unless it is absent, empty or has a matching entry."""

        def has_match(pattern: str) -> bool:
            glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            return len(self._system.listStatus(self._path, glob_filter)) > 0

        if self.exists() and not has_match(expected_glob) and has_match("*"):
            raise FileExistsError(
                f"{self} holds something other than an earlier result of this kind"
            )

    def children(self) -> list["Location"]:
        """Return this folder's entries sorted by name, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def touch(self) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._system.createNewFile(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def create_text(self, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f".{self._path.getName()}.draft"
        )
        with closing(self._system.create(temp_file._path, True)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)


AnyPath = str | PathLike | Location
