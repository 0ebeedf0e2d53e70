"""A thin wrapper around the Hadoop FileSystem API for the folder operations that the stores need."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_on_mounted_disk(self) -> bool:
        """Return True if the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme even if the path omits it."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return True if the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return True if the path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def partition_numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the ``column=N`` subfolders in ascending order."""
        if not self.exists():
            return []
        # Fetch the whole listing in one call; getting each name would cost several JVM round trips per folder.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        prefix = re.escape(f"/{self._path.getName()}/{column}=")
        return sorted(map(int, re.findall(prefix + r"(-?\d+)[,}]", listing)))

    def rename_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.exists(target._path.getParent()):
            self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
