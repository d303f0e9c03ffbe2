"""File access that works the same on the driver and on executors, for any Arrow file system."""

import errno
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CONNECTIONS: dict[str, tuple[fs.FileSystem, str]] = {}


class CrossDeviceError(OSError):
    """Raised when a rename would cross file systems or devices."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a bare path with the cluster's default file system, so Spark and Arrow resolve it the same way."""
    if "://" in path or path.startswith("file:"):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    return (
        os.path.abspath(path)
        if default_fs.startswith("file:")
        else join(default_fs, path)
    )


def join(folder: str, *parts: str) -> str:
    """Join path parts with single slashes. A part with a leading slash is still relative to ``folder``."""
    return "/".join(
        [folder.rstrip("/"), *(part.strip("/") for part in parts if part.strip("/"))]
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system of ``path`` and the path within it. Percent signs and spaces are treated literally."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _CONNECTIONS:
        _CONNECTIONS[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _CONNECTIONS[root_uri]
    return filesystem, join(base_path, relative_path)


def describe(path: str) -> fs.FileInfo:
    """Return the type, size and modification time of ``path``."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return describe(path).type != fs.FileType.NotFound


def list_folder(folder: str) -> list[fs.FileInfo]:
    """List the entries directly inside ``folder``, or return an empty list if it does not exist."""
    filesystem, fs_path = resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def scan_folder(folder: str) -> Iterator[fs.FileInfo]:
    """Yield the same entries as :func:`list_folder`, with only the metadata that the listing itself provides.

    A locally mounted folder is scanned lazily and provides only names and whether each entry is a folder. A remote
    listing also includes sizes and modification times, but Arrow can only fetch it all at once.
    """
    filesystem, fs_path = resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem) and os.path.isdir(fs_path):
        with os.scandir(fs_path) as entries:
            for entry in entries:
                yield fs.FileInfo(
                    entry.path,
                    fs.FileType.Directory if entry.is_dir() else fs.FileType.Unknown,
                )
    else:
        yield from list_folder(folder)


def open_file(path: str) -> NativeFile:
    """Open ``path`` for random-access reading."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def read_bytes(path: str) -> bytes:
    with open_file(path) as source:
        return source.read()


@contextmanager
def create_file(path: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it to ``path`` once complete, which makes task retries safe."""
    filesystem, fs_path = resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = join(folder, f".{uuid.uuid4().hex}.partial")
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            yield sink
        filesystem.move(temp_path, fs_path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def move(source: str, destination: str) -> None:
    """Rename a file within one volume. Never overwrites an existing file."""
    source_fs, source_path = resolve_filesystem(source)
    destination_fs, destination_path = resolve_filesystem(destination)
    if not source_fs.equals(destination_fs):
        raise CrossDeviceError(destination)
    if exists(destination):
        raise FileExistsError(destination)
    source_fs.create_dir(destination_path.rpartition("/")[0])
    try:
        source_fs.move(source_path, destination_path)
    except OSError as error:
        if error.errno == errno.EXDEV:
            raise CrossDeviceError(destination) from error
        raise


def copy(source: str, destination: str) -> None:
    """Copy a file to any volume, making it visible only once complete. Never overwrites an existing file."""
    if exists(destination):
        raise FileExistsError(destination)
    with open_file(source) as source_file, create_file(destination) as sink:
        shutil.copyfileobj(source_file, sink)


def remove_folder(folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created during this run."""
    filesystem, fs_path = resolve_filesystem(folder)
    if exists(folder):
        filesystem.delete_dir(fs_path)
