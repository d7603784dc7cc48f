"""I/O for small text files on any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._raw = self._fs
        if self._fs.getUri().getScheme() == "file":
            # Bypass checksums: a local file and its .crc sidecar cannot be replaced atomically.
            self._raw = self._java("org.apache.hadoop.fs.RawLocalFileSystem")()
            self._raw.initialize(self._fs.getUri(), self._fs.getConf())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves identically in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._raw.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._raw.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, failing if the path already exists."""
        stream = self._raw.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _rename(self, source: str, target: str) -> bool:
        return self._raw.rename(self._path(source), self._path(target))

    def move_folder(self, source: str, target: str) -> None:
        """Rename a folder. If the target exists, the folder is moved inside it instead."""
        self._rename(source, target)

    def replace_text(self, path: str, text: str) -> None:
        """Atomically write or replace a UTF-8 file, so that readers never see a partial write."""
        if self._raw.isDirectory(self._path(path)):
            raise IsADirectoryError(path)
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.create_text(temp_path, text)
        if not self._rename(temp_path, path):
            # HDFS and object stores need the OVERWRITE option to replace an existing file.
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._java(
                "org.apache.hadoop.fs.FileContext"
            ).getFileContext(self._fs.getUri(), self._fs.getConf())
            file_context.rename(self._path(temp_path), self._path(path), options)

    def new_folder(self, parent: str) -> "OwnFolder":
        """Create a uniquely named temporary folder under `parent` that is deleted on exit."""
        path = f"{parent}/{uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))
        return OwnFolder(path, self._fs, self._path(path))


class OwnFolder:
    """A temporary folder created by this run. The library never deletes any other folder."""

    def __init__(self, path: str, file_system, hadoop_path) -> None:
        self.path = path
        self._fs = file_system
        self._handle = hadoop_path

    def remove(self) -> None:
        """Delete the folder immediately instead of on exit."""
        self._fs.cancelDeleteOnExit(self._handle)
        self._fs.delete(self._handle, True)


class SequencedLog:
    """A log of JSON entries numbered from 1. Only one writer can claim each sequence number."""

    def __init__(self, files: HadoopFileSystem, folder: str) -> None:
        self._files = files
        self._folder = folder

    def _file(self, seq: int) -> str:
        return f"{self._folder}/{seq:010}/entry.json"

    def last_number(self) -> int:
        """Return the highest sequence number, or 0 if the log is empty.

        Uses binary search, which is safe because the sequence has no gaps.
        """

        def is_unclaimed(seq: int) -> bool:
            return not self._files.exists(self._file(seq))

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def read(self, seq: int) -> dict:
        """Return the entry with sequence number `seq`."""
        return json.loads(self._files.read_text(self._file(seq)))

    def claim(self, seq: int, entry: dict) -> bool:
        """Try to commit `entry` at `seq`. Return False if another writer claimed it first.

        The entry is committed by renaming its parent folder, because a folder rename never
        overwrites a non-empty folder, whereas a file rename can overwrite an existing file.
        """
        token = uuid4().hex
        temp_folder = f"{self._folder}/_draft-{token}"
        self._files.create_text(
            f"{temp_folder}/entry.json", json.dumps({**entry, "token": token})
        )
        self._files.move_folder(temp_folder, f"{self._folder}/{seq:010}")
        return self.read(seq).get("token") == token

    def rewrite(self, seq: int, entry: dict) -> None:
        """Overwrite an entry that this writer has claimed."""
        self._files.replace_text(self._file(seq), json.dumps(entry))
