"""File utilities for any file system that Spark supports: local, HDFS or object storage."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Write in chunks: bytes are sent to the JVM as text, using several times their size in heap memory.
_WRITE_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class Location:
    """A file or directory path in the format accepted by Spark's readers and writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, for use outside Spark."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def _listing(self) -> DataFrame:
        """List data files recursively, using Spark to scale to millions of files."""
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)

    def digest(self) -> str:
        """Return a fingerprint of file sizes, modification times and, for a directory, names."""
        fs, path = self._hadoop()
        if (status := fs.getFileStatus(path)).isFile():
            return f"{status.getLen()} {status.getModificationTime()}"
        relative_path = F.substring_index("path", f"/{self.name}/", -1)
        checksum = F.bit_xor(F.xxhash64(relative_path, "length", "modificationTime"))
        return " ".join(map(str, self._listing().agg(F.count("*"), checksum).first()))

    def head(self, size: int) -> bytes:
        """Read the first ``size`` bytes of this file, or of the largest under this directory."""
        largest_file = self._listing().orderBy(F.desc("length")).select("path").first()
        return (
            Location(self.spark, largest_file.path)._read(size) if largest_file else b""
        )

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        return self._read(2**31 - 1).decode()

    def _read(self, size: int) -> bytes:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._hadoop()
        _, temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop()
        stream = fs.create(temp_path, False)
        try:
            for start in range(0, len(content), _WRITE_CHUNK_SIZE):
                stream.write(content[start : start + _WRITE_CHUNK_SIZE])
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(self.path)


class UniqueFolder(Location):
    """A directory with a unique random name. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid.uuid4().hex}").path)

    def discard(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits. It must already exist."""
        fs, path = self._hadoop()
        fs.deleteOnExit(path)
