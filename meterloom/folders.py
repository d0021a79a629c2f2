"""Directory operations missing from the DataFrame API, for any file system that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Fetching one joined string from the JVM is much faster than fetching one object per entry.
        paths = self._hadoop.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        joined_paths = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            "\n"
        )
        return sorted(path.rpartition("/")[2] for path in joined_paths.splitlines())

    def modified_ms(self, name: str) -> int:
        """Return the modification time of an entry in epoch milliseconds."""
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def set_modified_ms(self, name: str, epoch_ms: int) -> None:
        """Set the modification time of an entry, if the file system supports it."""
        self._fs.setTimes(self._entry(name), epoch_ms, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the target exists or the rename fails."""
        target = self._entry(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")

    def delete(self, name: str) -> None:
        """Delete an entry recursively."""
        self._fs.delete(self._entry(name), True)

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, name: str, text: str) -> str:
        """Write a small text file if it does not already exist, and return the stored contents."""
        if self.holds(name):
            return self.read(name)
        temp_name = f"{name}.draft"
        stream = self._fs.create(self._entry(temp_name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)
        return text

    def _entry(self, name: str):
        return self._hadoop.Path(self._path, name)
