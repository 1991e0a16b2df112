"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, resolved using the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, relative_path: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def read_text(self, relative_path: str) -> str:
        with closing(self._files.open(self._path.suffix(f"/{relative_path}"))) as file:
            return file.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small file to the folder."""
        temp_path = self._path.suffix(f"/{name}.draft")
        target = self._path.suffix(f"/{name}")
        with closing(self._files.create(temp_path)) as file:
            file.write(text.encode())
        if not self._files.rename(temp_path, target):
            raise OSError(f"cannot create {target.toString()}")

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Yield the names of children matching a glob pattern, in reverse lexicographic order."""
        children = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        for index in reversed(range(len(children))):
            yield children[index].getPath().getName()


class OwnedFolder(HadoopPath):
    """A folder that is created by this object and can only be removed through it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")
        self.path = path
        self._files.mkdirs(self._path)

    def remove(self, child: str = "") -> None:
        """Remove the folder, or only the given child."""
        self._files.delete(self._path.suffix(f"/{child}"), True)


class TemporaryFolder(OwnedFolder):
    """A new folder under `parent` that is removed when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/funnelhouse-{uuid4().hex}")
        self._files.deleteOnExit(self._path)

    def remove_now(self) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._path)
