"""Write rendered tiles to a directory tree of image files, directly from the executors."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from verdigrid.session import defaults
from verdigrid.storage.files import Location

_STAGING_FOLDER = "_staging"
_MAX_NAME_BYTES = 255
_OBJECT_STORE_TYPES = ("s3", "gcs", "abfs")


def write_images(images_df: DataFrame, folder: str, content_col: str = "png") -> None:
    """Write each row's ``content_col`` to its ``file_path`` under ``folder``, after applying :func:`sanitize_path`.

    Each file is written atomically, so task retries and reruns are idempotent.
    """
    uri = Location(images_df.sparkSession, folder).arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        # Object store uploads are atomic. On other file systems, write to a staging file and then rename it.
        staging_path = (
            None
            if filesystem.type_name in _OBJECT_STORE_TYPES
            else f"{root}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        )
        for batch in batches:
            target_paths = [
                f"{root}/{sanitize_path(path)}"
                for path in batch["file_path"].to_pylist()
            ]
            for parent in (
                {posixpath.dirname(path) for path in [staging_path, *target_paths]}
                if staging_path
                else ()
            ):
                filesystem.create_dir(parent)
            for target_path, data in zip(target_paths, batch[content_col].to_pylist()):
                with filesystem.open_output_stream(
                    staging_path or target_path
                ) as stream:
                    stream.write(data)
                if staging_path:
                    filesystem.move(staging_path, target_path)
            yield batch.select(["file_path"])

    written_df = images_df.select("file_path", content_col).mapInArrow(
        write_partition, "file_path STRING"
    )
    with defaults(images_df.sparkSession):
        written_df.write.format("noop").mode("append").save()


def sanitize_path(path: str) -> str:
    """Replace each segment that allows path traversal or is an invalid file name with ``~`` followed by its hash."""

    def is_valid_segment(segment: str) -> bool:
        return (
            segment not in ("", ".", "..")
            and "\0" not in segment
            and len(segment.encode()) <= _MAX_NAME_BYTES
        )

    segments = path.split("/")
    return "/".join(
        (
            segment
            if is_valid_segment(segment)
            else f"~{hashlib.sha256(segment.encode()).hexdigest()[:32]}"
        )
        for segment in segments
    )
