"""File utilities that work on any file system supported by Spark."""

import errno
import os
import re
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession

_HARD_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


def get_local_write_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable the ``.crc`` sidecar of each Parquet file on local and mounted disks.

    Parquet pages have their own checksums. A session's configured ``fs.file.impl`` is not overridden.
    """
    if spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._java = spark._jvm
        self._path = getattr(self._java, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, not percent-encoded."""
        return self._system.makeQualified(self._path).toString()

    def arrow_uri(self) -> str:
        """Return the URI that tasks use to open this path with ``pyarrow.fs``."""
        return quote(self.qualified(), safe=":/@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def partition_folders(self, columns: Sequence[str]) -> list[str]:
        """Return the relative paths of the partition directories for ``columns``, or ``['']`` if there are no columns."""
        if not columns:
            return [""]
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.qualified())
        glob_pattern = getattr(self._java, "org.apache.hadoop.fs.Path")(
            escaped_path + "".join(f"/{name}=*" for name in columns)
        )
        matched_paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.globStatus(glob_pattern)
        )
        # Fetch all paths from the JVM as one string. Splitting is safe because Spark escapes newlines in partition names.
        listing = self._java.scala.Predef.genericWrapArray(matched_paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-len(columns) :])
            for path in listing.split("\n")
            if path
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            # Decode in the JVM: a string is transferred in one piece, whereas bytes are converted one by one.
            return getattr(self._java, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create the file with ``text`` as its content. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._claim(temp_path):
            raise FileExistsError(f"Another writer created {self.qualified()} first")

    def _claim(self, temp_path) -> bool:
        """Move ``temp_path`` to this path unless it already exists, and return whether the move succeeded."""
        if self._system.getUri().getScheme() == "file":
            # A local rename overwrites an existing file, whereas creating a hard link fails if the target exists.
            try:
                os.link(
                    *(
                        self._system.makeQualified(path).toUri().getPath()
                        for path in (temp_path, self._path)
                    )
                )
            except OSError as error:
                if error.errno == errno.EEXIST:
                    return False
                if error.errno not in _HARD_LINK_UNSUPPORTED_ERRNOS:
                    raise
            else:
                self._system.delete(temp_path, False)
                return True
        return not self.exists() and self._system.rename(temp_path, self._path)


class TemporaryFolder(Location):
    """A uniquely named temporary folder, deleted when its ``with`` block ends or else when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.qualified()

    def __exit__(self, *_: object) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
