"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A location on the cluster's file system. Exposes no delete operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._path_type(f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists. Checks the location itself if no name is given."""
        return self._system.exists(self._path(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._path())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        entries = self._system.listStatus(self._path()) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def first_file(self) -> str:
        """Search recursively and return the name of the first non-hidden file, or '' if there is none."""
        entries = self._system.listStatusIterator(self._path())
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if name.startswith((".", "_")):
                continue
            if file_name := (
                name
                if entry.isFile()
                else Folder(self._spark, f"{self.location}/{name}").first_file()
            ):
                return file_name
        return ""

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _draft(self, fs, text: str) -> str:
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = fs.create(self._path(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_name

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Never overwrites an existing file."""
        self.rename(self._draft(self._system, text), name)

    def replace_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small UTF-8 file. Readers see either the old or the new content."""
        # Bypass checksums for local files: a file and its checksum sidecar cannot be replaced together atomically.
        fs = (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )
        temp_path = self._path(self._draft(fs, text))
        if not fs.rename(temp_path, self._path(name)):
            hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
            options = self._spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                fs.getUri(), fs.getConf()
            )
            file_context.rename(temp_path, self._path(name), options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if ``new_name`` already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(
                f"Could not create {self.location}/{new_name}; is another job writing there?"
            )
