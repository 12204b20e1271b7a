"""List, hash and read files on executors.

Spark's built-in file sources list on a single machine and skip empty files and names starting with
`_` or `.`. These helpers use PyArrow instead, which needs its own access to the storage.
"""

import hashlib
import io
import posixpath
import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

ENTRIES_SCHEMA = "path string, size bigint, is_folder boolean"

_ROWS_PER_BATCH = 10_000


class RootFolder(NamedTuple):
    """A directory given by its fully qualified Hadoop path. All other paths are relative to it."""

    full_path: str

    def entries(self, folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the direct children of each directory in the `path` column as `ENTRIES_SCHEMA`."""
        file_system, base_path = self._open()
        for folder in (path for batch in folders for path in batch["path"].to_pylist()):
            listing = file_system.get_file_info(
                FileSelector(posixpath.join(base_path, folder))
            )
            children = [
                entry
                for entry in listing
                if entry.type in (FileType.File, FileType.Directory)
            ]
            for chunk in batched(children, _ROWS_PER_BATCH):
                yield pa.record_batch(
                    {
                        "path": [
                            posixpath.join(folder, entry.base_name) for entry in chunk
                        ],
                        "size": [entry.size or 0 for entry in chunk],
                        "is_folder": [not entry.is_file for entry in chunk],
                    }
                )

    def checksums(self, paths: pa.Array) -> pa.Array:
        """Compute the MD5 of each file, streaming it rather than loading it into memory."""
        file_system, base_path = self._open()
        digests = []
        for path in paths.to_pylist():
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                digests.append(hashlib.file_digest(stream, "md5").hexdigest())
        return pa.array(digests, pa.string())

    def lines(
        self, blocks: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        """Yield each `path, start, end` row with the non-empty lines starting in its byte range."""
        file_system, base_path = self._open()
        for block in (batch.slice(i, 1) for batch in blocks for i in range(len(batch))):
            path, start, end = (
                block[name][0].as_py() for name in ("path", "start", "end")
            )
            with io.BufferedReader(
                file_system.open_input_file(f"{base_path}/{path}")
            ) as file:
                if start:
                    file.seek(start - 1)
                    file.readline(end - start + 1)
                data = file.read(end - file.tell())
                if data and not data.endswith(b"\n"):
                    data += file.readline()
            text = data.decode("utf-8" if start else "utf-8-sig", errors="replace")
            lines = filter(None, text.replace("\r\n", "\n").split("\n"))
            yield block, pa.array(lines, pa.string())

    def _open(self) -> tuple[FileSystem, str]:
        # Hadoop paths are not URL-encoded and use the `s3a` scheme where PyArrow expects `s3`.
        return FileSystem.from_uri(
            quote(re.sub(r"\As3a:", "s3:", self.full_path), safe="/:@")
        )
