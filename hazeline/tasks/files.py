"""List and write files on executors, since Spark skips hidden files and has no binary sink."""

import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# An entry in a folder tree. The size is null for folders and for roots not yet inspected.
ENTRY_DDL = "uri STRING, file_path STRING, size BIGINT"
ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "file_path": pa.string(), "size": pa.int64()}
)


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a percent-encoded URI to its filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='%/:@')}"
    )


def list_folders(
    recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder to its entries, or recursively to all its files. Files pass through."""
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        pending = batch.filter(batch["size"].is_null()).to_pylist()
        while pending:
            entries = pa.RecordBatch.from_pylist(
                _list_entries(pending.pop()), ENTRY_SCHEMA
            )
            if recursive:
                pending += entries.filter(entries["size"].is_null()).to_pylist()
                entries = entries.filter(entries["size"].is_valid())
            yield entries


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``file_bytes`` to its ``file_path`` under the root, and yield the paths.

    Idempotent: a retried task writes the same bytes to the same paths.
    """
    filesystem, root = resolve_uri(root_uri)
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"]):
            target = f"{root}/{path.as_py()}"
            filesystem.create_dir(posixpath.dirname(target))
            with filesystem.open_output_stream(target, compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["file_path"])


def _list_entries(folder: dict) -> list[dict]:
    filesystem, path = resolve_uri(folder["uri"])
    if not folder["file_path"] and (root := filesystem.get_file_info(path)).is_file:
        return [{"uri": folder["uri"], "file_path": root.base_name, "size": root.size}]
    return [
        {
            "uri": f"{folder['uri']}/{quote(entry.base_name)}",
            "file_path": posixpath.join(folder["file_path"], entry.base_name),
            "size": entry.size if entry.is_file else None,
        }
        for entry in filesystem.get_file_info(FileSelector(path))
        if entry.type in (FileType.File, FileType.Directory)
    ]
