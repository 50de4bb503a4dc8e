"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system. `str()` returns the path for Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    def absolute(self) -> "Location":
        """Return the fully qualified location, including the scheme, as the catalog requires."""
        fs, path = self._resolve()
        return Location(self._spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list["Location"]:
        """Return this folder's entries sorted by name, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def child_sizes(self) -> dict[str, int]:
        """Map each entry's name to its recursive size in bytes. Any file name is supported."""
        fs, path = self._resolve()
        child_paths = (entry.getPath() for entry in fs.listStatus(path))
        return {
            child.getName(): fs.getContentSummary(child).getLength()
            for child in child_paths
        }

    def size(self) -> int:
        """Return the recursive size of this path in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
        fs, path = self._resolve()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self}")

    def new_folder(self, name: str) -> "OwnFolder":
        """Create a subfolder, raising `FileExistsError` if it already exists."""
        folder = OwnFolder(self._spark, f"{self}/{name}")
        fs, path = folder._resolve()
        if fs.exists(path):
            raise FileExistsError(str(folder))
        fs.mkdirs(path)
        return folder

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A folder created by `Location.new_folder` in this run. Only these folders can be deleted."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def date_entry(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of an entry in this folder, in epoch milliseconds."""
        fs, path = (self / name)._resolve()
        fs.setTimes(path, mtime_ms, -1)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)
