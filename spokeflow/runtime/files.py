"""Utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for paths and small text files."""

    def __init__(self, spark: SparkSession):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _open(self, location: str):
        path = self._path_type(location)
        return path.getFileSystem(self._conf), path

    def exists(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.exists(path)

    def is_file(self, location: str) -> bool:
        fs, path = self._open(location)
        return fs.isFile(path)

    def absolute_path(self, location: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toUri().getPath()

    def uri(self, location: str) -> str:
        """Return a fully qualified, percent-encoded URI that any process can resolve."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toUri().toASCIIString()

    def make_folder(self, location: str) -> None:
        fs, path = self._open(location)
        fs.mkdirs(path)

    def read_text(self, location: str) -> str:
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        fs, path = self._open(location)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._open(directory)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, source: str, target: str) -> None:
        """Publish a completed file or directory by renaming it, failing if the target exists."""
        fs, source_path = self._open(source)
        target_path = self._path_type(target)
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(
                f"could not publish {target}: is another job writing there?"
            )


class OwnedDirectory:
    """A directory created by this run at an unused path, so cleanup never deletes other data."""

    def __init__(self, files: HadoopFiles, parent: str, name: str | None = None):
        self._files = files
        self.location = f"{parent}/{name or uuid.uuid4().hex}"
        if files.exists(self.location):
            raise FileExistsError(f"{self.location} already exists")
        files.make_folder(self.location)

    def remove(self) -> None:
        fs, path = self._files._open(self.location)
        fs.delete(path, True)
