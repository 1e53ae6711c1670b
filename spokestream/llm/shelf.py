"""Arrays that tasks write to a shared folder and workers map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


class Shelf:
    """A folder of arrays.  In a folder that is mounted on every machine they are mapped where
    they lie, so that workers of one machine share the pages they touch; from any other
    store each is fetched once per task into a file without a name, which goes with the task."""

    def __init__(self, uri: str):
        self.uri, self.mapped = uri, {}

    def _open(self) -> tuple[fs.FileSystem, str]:
        if "://" in self.uri or self.uri.startswith("file:"):
            return fs.FileSystem.from_uri(self.uri.replace("file:/", "file:///", 1) if "://" not in self.uri else self.uri)
        return fs.LocalFileSystem(), self.uri

    def put(self, name: str, array: np.ndarray) -> None:
        """Write an array whole or not at all; a task that runs again writes the same."""
        files, root = self._open()
        files.create_dir(root)
        part = f"{root}/.{name}-{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
        files.move(part, f"{root}/{name}")

    def get(self, name: str, dtype, width: int = 0) -> np.ndarray:
        """An array by name, with ``width`` columns if given."""
        if name not in self.mapped:
            files, root = self._open()
            path = f"{root}/{name}"
            if not files.get_file_info(path).size:
                found = np.zeros(0, dtype)
            elif isinstance(files, fs.LocalFileSystem):
                found = np.memmap(path, dtype, "r")
            else:
                with tempfile.TemporaryFile(dir=os.environ.get("TMPDIR")) as copy, files.open_input_stream(path) as rows:
                    while block := rows.read(2 ** 24):
                        copy.write(block)
                    copy.flush()
                    found = np.memmap(copy, dtype, "r")
            self.mapped[name] = found.reshape(-1, width) if width else found
        return self.mapped[name]
