"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession

# By default a file stream silently skips files more than a week older than the newest it has
# seen, which would drop backfilled files that keep their original modification times.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class FileSystem:
    """Wrapper for the Hadoop file system of ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def names_in(self, folder: str, pattern: str) -> list[str]:
        """List the names in a folder that match a glob pattern. A missing folder gives ``[]``."""
        if not self._hadoop.isDirectory(self._path(folder)):
            return []
        statuses = self._hadoop.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return [status.getPath().getName() for status in statuses]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")

    def new_folder(self, path: str) -> "OwnFolder":
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")
        return OwnFolder(path, self._hadoop, self._path(path))


class OwnFolder:
    """A folder created by this process. The library never deletes any other folder."""

    def __init__(self, path: str, hadoop_fs, hadoop_path) -> None:
        self.path = path
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path

    def subfolder(self, name: str) -> "OwnFolder":
        return OwnFolder(
            f"{self.path}/{name}", self._hadoop, self._hadoop_path.suffix(f"/{name}")
        )

    def remove(self) -> None:
        self._hadoop.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._hadoop.deleteOnExit(self._hadoop_path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a path that Spark's file stream source accepts, converting a single file to a glob."""
    if not FileSystem(spark, path).is_file(path):
        return path
    folder, slash, name = escape_glob(path).rpartition("/")
    return f"{folder}{slash}{{{name}}}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, because Spark's readers treat every path as a glob pattern."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
