"""Read and write whole files as rows of `file_path, delivery, modified_at, content`."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.session import scratch_folder
from rowguard.sources.filesystem import HIDDEN_PATH_PATTERN, HadoopDirectory, FileInfo

DEFAULT_DELIVERY_DATE = date(1970, 1, 1)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_millis": pa.int64(), "length": pa.int64()}
)
_GLOB_METACHAR_PATTERN = r"[][{}*?\\]"
_DATED_FOLDER_PATTERN = r"(?:^|/)(\d{4}-\d{2}-\d{2})/"


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively, or a single file, into one row per file with its relative path.

    The delivery date comes from a `YYYY-MM-DD` directory in the file's path. All other files share
    `DEFAULT_DELIVERY_DATE`, so an undated directory is read as one delivery and an undated file never supersedes a
    dated delivery. Spark's reader skips empty files and names starting with `_` or `.`. These are listed separately,
    because omitting a sheet would revoke its grants.
    """
    root = HadoopDirectory(spark, path)
    base_dir = posixpath.dirname(root.path) if root.is_file() else root.path
    relative_path = F.substr("path", F.lit(len(base_dir.rstrip("/")) + 2))
    skipped_files = list(root.overlooked_files())
    files_df = _build_file_listing(
        spark, [file for file in skipped_files if not file.length]
    ).withColumn("content", F.lit(b""))
    if hidden_files := [file for file in skipped_files if file.length]:
        hidden_df = (
            _read_in_tasks(spark, root, hidden_files)
            if _is_arrow_accessible(root)
            else _read_copies(spark, hidden_files)
        )
        files_df = files_df.union(hidden_df)
    if not root.is_hidden():
        scanned_df = _scan(spark, root)
        files_df = files_df.union(
            scanned_df.filter(
                ~relative_path.rlike(HIDDEN_PATH_PATTERN) & (F.col("length") > 0)
            ).drop("length")
        )
    return files_df.select(
        relative_path.alias("file_path"),
        F.coalesce(
            F.regexp_extract(relative_path, _DATED_FOLDER_PATTERN, 1).try_cast("date"),
            F.lit(DEFAULT_DELIVERY_DATE),
        ).alias("delivery"),
        F.col("at").alias("modified_at"),
        "content",
    )


def write_folder(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's `content` to a file under a new directory, then read the files back.

    The directory must not exist, so source files cannot be overwritten. Names are percent-encoded on disk to prevent
    path traversal and to stop Spark from treating them as hidden. Writes are idempotent across task retries.
    """
    target = HadoopDirectory(files_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(target.path)
    target.create()
    uri = _arrow_uri(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_path, content in zip(batch["file_path"], batch["content"]):
                _write_file(
                    fs,
                    f"{root}/{_encode_storage_path(file_path.as_py())}",
                    content.as_py(),
                )
            yield batch.select(["file_path"])

    files_df.select("file_path", "content").mapInArrow(
        write_partition, "file_path STRING"
    ).count()
    committed_df = read_folder(files_df.sparkSession, output_dir).filter(
        ~F.col("file_path").rlike(r"(?<![^/])\.")
    )
    return committed_df.withColumn("file_path", F.url_decode("file_path"))


def _scan(spark: SparkSession, directory: HadoopDirectory) -> DataFrame:
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load(re.sub(_GLOB_METACHAR_PATTERN, r"\\\g<0>", directory.path))


def _build_file_listing(spark: SparkSession, files: list[FileInfo]) -> DataFrame:
    listing = pa.Table.from_pylist(
        [file._asdict() for file in files], _FILE_LISTING_SCHEMA
    )
    return spark.createDataFrame(listing).selectExpr(
        "path", "timestamp_millis(modified_millis) AS at"
    )


def _arrow_uri(directory: HadoopDirectory) -> str:
    return re.sub(r"^s3[an]:", "s3:", directory.uri)


def _is_arrow_accessible(directory: HadoopDirectory) -> bool:
    try:
        fs, path = FileSystem.from_uri(_arrow_uri(directory))
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _read_in_tasks(
    spark: SparkSession, root: HadoopDirectory, files: list[FileInfo]
) -> DataFrame:
    """Read the given files under `root` on executors using PyArrow. Each task reads one file at a time."""
    uri = _arrow_uri(root)
    root_length = len(root.path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                relative_path = path[root_length:].lstrip("/")
                with fs.open_input_stream(
                    posixpath.join(base_path, relative_path).rstrip("/"),
                    compression=None,
                ) as stream:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([stream.read()], pa.binary())
                    )

    listing_df = _build_file_listing(spark, files).repartition(
        min(len(files), spark.sparkContext.defaultParallelism)
    )
    return listing_df.mapInArrow(
        read_partition, "path STRING, at TIMESTAMP, content BINARY"
    )


def _read_copies(spark: SparkSession, files: list[FileInfo]) -> DataFrame:
    """Stage copies of the files under non-hidden names and scan them. Used when only Hadoop can access the storage."""
    staging_dir = HadoopDirectory(spark, scratch_folder(spark, "hidden-files"))
    for file in files:
        staging_dir.add_copy(hashlib.sha256(file.path.encode()).hexdigest(), file.path)
    contents_df = _scan(spark, staging_dir).select(
        F.substring_index("path", "/", -1).alias("name"), "content"
    )
    listing_df = _build_file_listing(spark, files).withColumn(
        "name", F.sha2("path", 256)
    )
    return contents_df.join(F.broadcast(listing_df), "name").select(
        "path", "at", "content"
    )


def _encode_storage_path(file_path: str) -> str:
    encoded = quote(file_path, safe="/" if all(file_path.split("/")) else "")
    return re.sub(r"(?<![^/])[._]|_$", lambda match: f"%{ord(match[0]):02X}", encoded)


def _write_file(fs: FileSystem, path: str, content: bytes) -> None:
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
