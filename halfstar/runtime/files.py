"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` that ``root`` resolves to."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive total for a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def address(self, path: str) -> str:
        """Return the fully qualified URI of a path, including the scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory and return its fully qualified URI."""
        self._system.mkdirs(self._path(path))
        return self.address(path)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not create {dst}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
