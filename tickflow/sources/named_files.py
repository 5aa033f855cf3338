"""Text files under exact names, written by Spark tasks and published together.

Spark's own writers choose the file names.  Here each row brings the path of
its file: tasks write whole files to a staging folder below the target, and
only when all of them are done do the files move to their names.  A write that
fails leaves nothing under those names.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

MOVES_AT_ONCE = 16


def file_system(uri: str):
    """The Arrow file system and the path on it that a Spark path stands for."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if ":" not in uri:
        return LocalFileSystem(), uri
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":" + path)


@dataclass
class WrittenFiles(WriterCommitMessage):
    """What one task wrote: its folder below the staging folder, and the files in it."""

    folder: str = ""
    names: list[str] = field(default_factory=list)


class NamedFilesWriter(DataSourceArrowWriter):
    """Writes rows ``(path, line)`` that come sorted by path."""

    def __init__(self, options: dict):
        self.root, self.header = options["path"].rstrip("/"), options["header"]
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator) -> WrittenFiles:
        import numpy as np

        fs, root = file_system(self.root)
        # Each attempt has its own folder, so a repeated or doubled task spoils nothing.
        written = WrittenFiles(f"{self.staging}/{uuid.uuid4().hex}")
        out = None
        try:
            for batch in iterator:
                if not batch.num_rows:
                    continue
                names, lines = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
                starts = np.r_[0, np.flatnonzero(names[1:] != names[:-1]) + 1, len(names)].tolist()
                for start, end in zip(starts, starts[1:]):
                    if not written.names or names[start] != written.names[-1]:
                        if out:
                            out.close()
                        written.names.append(names[start])
                        target = f"{root}/{written.folder}/{names[start]}"
                        fs.create_dir(target.rsplit("/", 1)[0])
                        out = fs.open_output_stream(target)
                        out.write(f"{self.header}\n".encode())
                    out.write(("\n".join(lines[start:end]) + "\n").encode())
        finally:
            if out:
                out.close()
        return written

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        fs, root = file_system(self.root)
        moves = [(f"{root}/{m.folder}/{name}", f"{root}/{name}") for m in messages if m for name in m.names]
        for folder in {target.rsplit("/", 1)[0] for _, target in moves}:
            fs.create_dir(folder)
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(lambda move: fs.move(*move), moves))
        self._clear()

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        self._clear()

    def _clear(self) -> None:
        """Remove the staging folder, which this write made."""
        from pyarrow.fs import FileType

        fs, root = file_system(self.root)
        if fs.get_file_info(f"{root}/{self.staging}").type == FileType.Directory:
            fs.delete_dir(f"{root}/{self.staging}")


class NamedFiles(DataSource):
    """``df.write.format("namedfiles")``: options ``path`` and ``header``."""

    @classmethod
    def name(cls) -> str:
        return "namedfiles"

    def schema(self) -> str:
        return "path string, line string"

    def writer(self, schema, overwrite: bool) -> NamedFilesWriter:
        return NamedFilesWriter(self.options)


def write_named_files(rows: DataFrame, root: str, header: str, order: list[str]) -> None:
    """Write ``line`` of each row to the file ``path`` below ``root``, after a header line.

    A file's lines are in the given order, and the file replaces an earlier one of its
    name.  One task writes a file, streaming its sorted lines; other files stay as they are.
    """
    # Python workers get this module by value, so it needn't be installed on them.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows.sparkSession.dataSource.register(NamedFiles)
    rows = rows.repartition("path").sortWithinPartitions("path", *order).select("path", "line")
    rows.write.format("namedfiles").option("path", root).option("header", header).mode("append").save()
