"""Executor-side functions to write, check, list and read landing area files.

These use Arrow file systems because Spark's writers choose their own file names, while its readers collect all file
statuses in one process and do not expose a file's header to the task reading a split. The module is pickled by value
and shipped with each task, so it imports nothing from the rest of the library.
"""

import errno
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

ESCAPE_CHAR = "~"

# Spark cannot read file names with a leading dot or underscore, the in-progress copy suffix, colons,
# backslashes or control characters. Escaping a leading dot also prevents path traversal via '..'.
_UNSAFE_CHAR_PATTERN = re.compile(r"\A[._]|\.(?=_COPYING_\Z)|[~:/\\\x00-\x1f\x7f]")
# Matches in-progress copies and metadata files, but never an escaped file name.
_HIDDEN_NAME_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z")

_NON_WHITESPACE_PATTERN = re.compile(rb"[^ \t\r\n]")
_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 2**16
_HASH_CHUNK_BYTES = 2**22
_READ_BYTES_PER_BATCH = 2**22
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema({"stored_path": pa.string(), "length": pa.int64()})


def stored_name(segment: str) -> str:
    """Escape unsafe characters in a path segment as ``~XX``. An empty segment becomes a single ``~``."""
    return (
        _UNSAFE_CHAR_PATTERN.sub(
            lambda match: f"{ESCAPE_CHAR}{ord(match[0]):02X}", segment
        )
        or ESCAPE_CHAR
    )


def write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``file_path``, replacing ``content`` with ``modified_ns`` and ``error``."""
    file_system, root = _open_root(root_uri)
    for batch in batches:
        mtimes = [None] * batch.num_rows
        errors = [None] * batch.num_rows
        for i, (file_path, content) in enumerate(
            zip(batch["file_path"].to_pylist(), batch["content"])
        ):
            try:
                target_path = _place(file_system, root, file_path)
                _write_atomically(file_system, target_path, content.as_buffer())
                mtimes[i] = file_system.get_file_info(target_path).mtime_ns
            except OSError as error:
                errors[i] = str(error)
        result = batch.drop_columns("content").append_column(
            "modified_ns", pa.array(mtimes, pa.int64())
        )
        yield result.append_column("error", pa.array(errors, pa.string()))


def check_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reconcile ``size_bytes``, ``modified_ns`` and ``md5`` with storage, flagging changed rows as ``stale``.

    A file is only rehashed if its size or modification time changed. All three columns are null for a missing file.
    """
    file_system, root = _open_root(root_uri)
    for batch in batches:
        entries = batch.to_pylist()
        for entry in entries:
            info = _find_file(file_system, root, entry["file_path"])
            if (info.size, info.mtime_ns) != (
                entry["size_bytes"],
                entry["modified_ns"],
            ):
                md5 = _compute_md5(file_system, info.path) if info.is_file else None
                entry.update(
                    size_bytes=info.size,
                    modified_ns=info.mtime_ns,
                    md5=md5,
                    response_id=None,
                    stale=True,
                )
        yield pa.RecordBatch.from_pylist(entries, batch.schema)


def list_folders(
    root_uri: str, recursive: bool, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``stored_path`` and ``length`` of every entry in each input folder.

    Folder paths end with a slash, except for the root's, which is empty. Folders have a null length. If ``recursive``
    is set, subfolders are replaced by all files beneath them.
    """
    file_system, root = _open_root(root_uri)
    for batch in folders:
        entries = _entries(
            file_system, root, batch["stored_path"].to_pylist(), recursive
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)


def read_files(
    root_uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the full ``content`` of the file at each ``stored_path``, yielding batches of a few megabytes."""
    file_system, root = _open_root(root_uri)
    for batch in files:
        contents, buffered_bytes = [], 0
        for num_read, stored_path in enumerate(batch["stored_path"].to_pylist(), 1):
            with file_system.open_input_file(f"{root}/{stored_path}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _READ_BYTES_PER_BATCH or num_read == batch.num_rows:
                yield batch[num_read - len(contents) : num_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def read_pieces(
    root_uri: str, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``content`` to each split (``stored_path``, ``start``, ``stop``): the file header plus the split's lines."""
    for split, header, lines in _read_splits_with_headers(root_uri, pieces):
        yield split.append_column("content", pa.array([header + lines], pa.binary()))


def count_lines(
    root_uri: str, pieces: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like :func:`read_pieces`, but add only ``line_count``, the number of line terminators in the split."""
    for split, _, lines in _read_splits_with_headers(root_uri, pieces):
        line_count = lines.count(b"\n") + lines.count(b"\r") - lines.count(b"\r\n")
        yield split.append_column("line_count", pa.array([line_count], pa.int64()))


def _entries(
    file_system: FileSystem, root: str, folders: list[str], recursive: bool
) -> Iterator[dict]:
    while folders:
        folder = folders.pop()
        for info in file_system.get_file_info(
            FileSelector(f"{root}/{folder}".rstrip("/"))
        ):
            if _HIDDEN_NAME_PATTERN.search(info.base_name) or info.type not in (
                FileType.File,
                FileType.Directory,
            ):
                continue
            if info.is_file:
                yield {"stored_path": folder + info.base_name, "length": info.size}
            elif recursive:
                folders.append(f"{folder}{info.base_name}/")
            else:
                yield {"stored_path": f"{folder}{info.base_name}/"}


def _read_splits_with_headers(
    root_uri: str, pieces: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, bytes, bytes]]:
    """Yield each split, its file's bytes through the end of the header, and the data lines that start in the split."""
    file_system, root = _open_root(root_uri)
    for batch in pieces:
        for i, split in enumerate(batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{split['stored_path']}") as file:
                header_pos = _find_next_match_end(_NON_WHITESPACE_PATTERN, file, 0)
                bounds = (0, split["start"], split["stop"])
                header_end, start, stop = (
                    _find_next_match_end(_LINE_END_PATTERN, file, max(pos, header_pos))
                    for pos in bounds
                )
                header, lines = file.read_at(header_end, 0), file.read_at(
                    stop - start, start
                )
            # A trailing CR in the header would form a CRLF with a leading LF in the split, dropping an empty line.
            yield batch.slice(i, 1), (
                header + b"\n" if header.endswith(b"\r") else header
            ), lines


def _find_next_match_end(
    pattern: re.Pattern, file: pa.NativeFile, position: int
) -> int:
    """Return the end offset of the next match of a single-byte pattern, or the file size if there is no match."""
    size = file.size()
    for offset in range(position, size, _SEARCH_BYTES):
        if match := pattern.search(
            file.read_at(min(_SEARCH_BYTES + 1, size - offset), offset)
        ):
            return offset + match.end()
    return size


def _open_root(root_uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root_uri))


def _candidate_paths(root: str, file_path: str) -> tuple[str, str]:
    """Return a file's nested path and its flattened fallback path.

    A server may expose 'a/b' as both a file and a folder. Whichever is written second uses the flattened path.
    """
    return (
        "/".join([root, *map(stored_name, file_path.split("/"))]),
        f"{root}/{stored_name(file_path)}{ESCAPE_CHAR}",
    )


def _find_file(file_system: FileSystem, root: str, file_path: str) -> FileInfo:
    for path in _candidate_paths(root, file_path):
        try:
            if (info := file_system.get_file_info(path)).is_file:
                return info
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
    return FileInfo(file_path, FileType.NotFound)


def _compute_md5(file_system: FileSystem, path: str) -> str:
    digest = hashlib.md5()
    with file_system.open_input_file(path) as file:
        while chunk := file.read(_HASH_CHUNK_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def _place(file_system: FileSystem, root: str, file_path: str) -> str:
    """Create the parent folder and return the write path, using the flattened path on a file/folder conflict."""
    nested_path, flat_path = _candidate_paths(root, file_path)
    try:
        file_system.create_dir(nested_path.rpartition("/")[0])
    except (FileExistsError, NotADirectoryError):
        return flat_path
    return (
        flat_path
        if file_system.get_file_info(nested_path).type == FileType.Directory
        else nested_path
    )


def _write_atomically(
    file_system: FileSystem, target_path: str, content: pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    temp_path = f"{target_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.part"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.write(content)
        file_system.move(temp_path, target_path)
    except Exception:
        file_system.delete_file(temp_path)
        raise
