"""Path resolution, file listing and JSON metadata files on a local disk, HDFS or an object store."""

import json
import os
import re
import uuid
from contextlib import suppress
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoredFile(NamedTuple):
    """Metadata for a listed file. `name` is relative to the folder that was listed."""

    name: str
    uri: str
    size: int
    modified_ns: int | None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as Spark resolves it. Raise if the path is blank."""
    if not path or not str(path).strip():
        raise ValueError("the path is blank")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a file or folder. Raise if it does not exist."""
    uri = qualify_path(spark, path)
    if _file_type(uri) not in (fs.FileType.File, fs.FileType.Directory):
        raise FileNotFoundError(f"{path} is neither a file nor a folder")
    return uri


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified URI. Also works on executors."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def is_folder(uri: str) -> bool:
    return _file_type(uri) == fs.FileType.Directory


def base_name(uri: str) -> str:
    return uri.rstrip("/").rsplit("/", 1)[-1]


def make_folder(uri: str) -> None:
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def remove_own_folder(uri: str) -> None:
    """Delete a working folder created by this run, if it exists. Never pass a user-supplied path."""
    filesystem, path = resolve_filesystem(uri)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)


def list_files(uri: str, recursive: bool = False) -> list[StoredFile]:
    """List a folder's files sorted by name, or the single file at `uri`. Includes names starting with `_` or `.`."""
    filesystem, path = resolve_filesystem(uri)
    if not is_folder(uri):
        info = filesystem.get_file_info(path)
        return (
            [StoredFile(info.base_name, uri, info.size, info.mtime_ns)]
            if info.is_file
            else []
        )
    infos = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    entries = [
        (info.path.removeprefix(path).lstrip("/"), info)
        for info in infos
        if info.is_file
    ]
    return sorted(
        StoredFile(name, f"{uri}/{name}", info.size, info.mtime_ns)
        for name, info in entries
    )


def list_folders(uri: str) -> list[str]:
    """Return the names of the immediate subfolders of `uri`, or an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    infos = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        info.base_name for info in infos if info.type == fs.FileType.Directory
    )


def check_no_overlap(output_uri: str, *input_uris: str) -> None:
    """Raise if `output_uri` equals, contains or is nested under any of `input_uris`."""
    output_prefix = _normalize_uri(output_uri)
    for input_uri in input_uris:
        input_prefix = _normalize_uri(input_uri)
        if input_prefix.startswith(output_prefix) or output_prefix.startswith(
            input_prefix
        ):
            raise ValueError(f"the output {output_uri} overlaps the input {input_uri}")


def read_json_file(uri: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_stream(path) as stream:
        return json.loads(stream.read())


def write_note(uri: str, value: Any) -> None:
    """Atomically write `value` to a small JSON file."""
    filesystem, path = resolve_filesystem(uri)
    folder = path.rsplit("/", 1)[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(json.dumps(value).encode())
    filesystem.move(temp_path, path)


def _file_type(uri: str) -> fs.FileType:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type


def _normalize_uri(uri: str) -> str:
    resolved = (
        os.path.realpath(resolve_filesystem(uri)[1]) if uri.startswith("file:") else uri
    )
    return resolved.rstrip("/") + "/"
