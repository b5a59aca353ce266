"""File I/O helpers that run inside Spark tasks.

Spark's writers choose their own file names, and its readers skip empty files, some folders and byte
order marks. A landing folder needs fixed file names and must account for everything those readers skip.
"""

import posixpath
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LISTING_SCHEMA = "file_path string, size bigint, modified_micros bigint"

_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "modified_micros": pa.int64()}
)
# Longer than any header plus its line terminator.
_HEAD_BYTES = 256


def list_top_folders(root: str) -> list[str]:
    """Return the listing partitions of `root`: an empty string for its own files, then each top-level folder."""
    filesystem, folder = _open(root)
    return [
        "",
        *(
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
            if not entry.is_file
        ),
    ]


def files_in(root: str, top_folder: str) -> pa.RecordBatch:
    """List the files in one partition from `list_top_folders` as a `LISTING_SCHEMA` batch."""
    filesystem, folder = _open(root)
    selector = fs.FileSelector(
        f"{folder}/{top_folder}".rstrip("/"),
        allow_not_found=True,
        recursive=bool(top_folder),
    )
    return _build_listing_batch(folder, filesystem.get_file_info(selector))


def compute_listing_digest(root: str) -> str:
    """Compute a digest that changes when any file under `root` is added, modified or deleted."""
    digest = sha256()
    for top_folder in sorted(list_top_folders(root)):
        digest.update(
            repr(files_in(root, top_folder).sort_by("file_path").to_pydict()).encode()
        )
    return digest.hexdigest()


def list_top(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        yield pa.record_batch({"folder": list_top_folders(root)})


def list_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for top_folder in batch["folder"].to_pylist():
            yield files_in(root, top_folder)


def add_first_bytes(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `first_bytes` column by reading only the start of each row's `file_path`."""
    filesystem, folder = _open(root)

    def read_head(file_path: str) -> bytes:
        with filesystem.open_input_stream(_join_path(folder, file_path)) as stream:
            return stream.read(_HEAD_BYTES)

    for batch in batches:
        yield batch.append_column(
            "first_bytes",
            pa.array(map(read_head, batch["file_path"].to_pylist()), pa.binary()),
        )


def look_up(root: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `LISTING_SCHEMA` metadata for each `file_path` that is an existing file under `root`."""
    filesystem, folder = _open(root)
    for batch in batches:
        paths = [_join_path(folder, path) for path in batch["file_path"].to_pylist()]
        yield _build_listing_batch(folder, filesystem.get_file_info(paths))


def _build_listing_batch(folder: str, entries: list[fs.FileInfo]) -> pa.RecordBatch:
    files = [entry for entry in entries if entry.is_file]
    paths = [entry.path[len(folder) + 1 :] for entry in files]
    return pa.record_batch(
        [paths, [f.size for f in files], [f.mtime_ns // 1000 for f in files]],
        schema=_LISTING_ARROW_SCHEMA,
    )


def write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write (`file_path`, `header`, `line_text`) rows, pre-sorted by file, and yield each file's row count.

    Each file is written to a temporary path and then renamed, so a failed task leaves no partial target file
    and retries are idempotent. Null lines are skipped; a file with only null lines is written empty.
    """
    filesystem, folder = _open(root)
    for file_path, chunks in groupby(_split_batches_by_file(batches), itemgetter(0)):
        target_path = _join_path(folder, file_path)
        parent = posixpath.dirname(target_path)
        temp_path = f"{parent}/.{uuid4().hex}.tmp"
        filesystem.create_dir(parent)
        row_count = 0
        with filesystem.open_output_stream(temp_path) as stream:
            for _, chunk in chunks:
                lines = chunk.filter(chunk["line_text"].is_valid())
                header = (
                    [] if row_count else lines["header"][:1].drop_null().to_pylist()
                )
                stream.write(
                    "\n".join([*header, *lines["line_text"].to_pylist(), ""]).encode()
                )
                row_count += len(lines)
        filesystem.move(temp_path, target_path)
        yield pa.record_batch({"file_path": [file_path], "row_count": [row_count]})


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        start = 0
        for file_path, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield file_path, batch.slice(start, end - start)
            start = end


def _open(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def _join_path(folder: str, file_path: str) -> str:
    if ".." in file_path.split("/"):
        raise ValueError(f"{file_path!r} leads out of the landing folder")
    return f"{folder}/{file_path}"
