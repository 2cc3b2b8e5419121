"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system (HDFS, S3, local)."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Resolve a name against this folder. A fully qualified path is returned unchanged."""
        return name if ":/" in name else f"{self.uri}/{name}"

    def relative(self, path: str) -> str:
        """Make a fully qualified path relative to this folder. A path outside it is returned unchanged."""
        return path.removeprefix(f"{self.uri}/")

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a folder."""
        return self._fs.getFileStatus(self._at(name)).isFile()

    def modified(self, name: str) -> int:
        """Return the modification time of an existing file or folder, in epoch milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        matches = self._fs.globStatus(self._at(pattern)) or []
        return sorted(self.relative(status.getPath().toString()) for status in matches)

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._at(pattern))
        return (
            self.relative(matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def read_text(self, name: str) -> str:
        """Return the content of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return self.path(name)

    def _at(self, name: str):
        return self._path_class(self.path(name))
