"""Helpers for directories and small text files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

# Paths created by this process. No other paths are ever deleted.
_OWNED_PATHS: set[str] = set()


class Folder:
    """A directory identified by a Hadoop path or URI. Methods accept absolute paths or paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def uri_of(self, path: str) -> str:
        return self._locate(path).toString()

    def exists(self, path: str = ".") -> bool:
        return self._fs.exists(self._locate(path))

    def is_file(self, path: str = ".") -> bool:
        return self._fs.isFile(self._locate(path))

    def names_in(self, path: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size_of(self, path: str = ".") -> int:
        return self._fs.getContentSummary(self._locate(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._locate(path))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if the file already exists."""
        temp_path = self.claim("_pending")
        stream = self._fs.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._rename_unless_taken(temp_path, path)
        finally:
            self.remove_own(temp_path)
        _OWNED_PATHS.add(self.uri_of(path))

    def claim(self, prefix: str) -> str:
        """Return a unique path starting with `prefix`, marked as owned so that this process can delete it."""
        path = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _OWNED_PATHS.add(self.uri_of(path))
        return path

    def claim_for_session(self, prefix: str) -> str:
        """Create a unique directory that is deleted when Spark shuts down."""
        path = self.claim(prefix)
        self._fs.mkdirs(self._locate(path))
        self._fs.deleteOnExit(self._locate(path))
        return path

    def claim_parts(self, parent: str) -> list[str]:
        """List the partition directories in `parent`. If it is owned, mark each as individually deletable."""
        partition_paths = [f"{parent}/{name}" for name in self.names_in(parent)]
        if self.uri_of(parent) in _OWNED_PATHS:
            _OWNED_PATHS.update(map(self.uri_of, partition_paths))
        return partition_paths

    def remove_own(self, path: str) -> None:
        """Delete a path only if this process owns it. Also delete an owned parent with no visible entries left."""
        uri = self.uri_of(path)
        if uri not in _OWNED_PATHS:
            return
        _OWNED_PATHS.discard(uri)
        self._fs.delete(self._locate(path), True)
        parent = uri.rpartition("/")[0]
        if parent in _OWNED_PATHS and not self.names_in(parent):
            self.remove_own(parent)

    def _locate(self, path: str):
        return self._path_class(self._root, path)

    def _rename_unless_taken(self, source: str, target: str) -> None:
        # HDFS rejects a rename onto an existing file, but other file systems overwrite it, so check first.
        self._fs.mkdirs(self._locate(target).getParent())
        if not self.exists(target) and self._fs.rename(
            self._locate(source), self._locate(target)
        ):
            return
        if self.exists(target):
            raise FileExistsError(self.uri_of(target))
        raise OSError(f"{self.uri_of(target)} could not be created")
