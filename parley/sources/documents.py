"""Read a folder tree of documentation files as one row per file.

Spark's file sources skip names that start with ``_`` or ``.`` and empty
files, and the text reader trims a final newline, none of which a document
corpus can afford.  So the listing itself is distributed: the driver lists
only the root's immediate entries, each top-level subtree becomes a task
that walks it through Arrow's file-system layer (local, HDFS, S3 and GCS
alike), and the found files are spread over tasks that read their bytes.
No full path list ever passes through the driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parley.session import bound_batches

READ_TASKS = 64
# Characters of text that a reading task holds before it passes them on.
READ_CHARS = 4 << 20


def _fs_and_path(uri: str):
    from pyarrow import fs as pafs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def _top_level(root: str) -> tuple[str, list[tuple[str, bool]]]:
    from pyarrow import fs as pafs
    filesystem, path = _fs_and_path(root)
    infos = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    return path.rstrip("/"), [(i.path, i.type == pafs.FileType.Directory) for i in infos]


def list_files(spark: SparkSession, root: str, suffix: str = ".md") -> DataFrame:
    """``(path, rel_path)`` of every file below ``root`` whose name ends in ``suffix``."""
    base, entries = _top_level(root)
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("rel_path", T.StringType())])
    if not entries:
        return spark.createDataFrame([], schema)
    tops = spark.createDataFrame([(p, d) for p, d in entries], "entry string, is_dir boolean")
    tops = tops.repartition(min(len(entries), READ_TASKS))

    def walk(batches):
        from pyarrow import fs as pafs
        filesystem, _ = _fs_and_path(root)
        for pdf in batches:
            found = []
            for entry, is_dir in zip(pdf["entry"], pdf["is_dir"]):
                if is_dir:
                    infos = filesystem.get_file_info(pafs.FileSelector(entry, recursive=True))
                    found += [i.path for i in infos
                              if i.type == pafs.FileType.File and i.base_name.endswith(suffix)]
                elif entry.rsplit("/", 1)[-1].endswith(suffix):
                    found.append(entry)
            if found:
                yield pd.DataFrame({"path": found,
                                    "rel_path": [p[len(base) + 1:] for p in found]})

    return tops.mapInPandas(walk, schema)


def read_documents(spark: SparkSession, root: str, suffix: str = ".md",
                   path_prefix: str = "../../../", read_tasks: int | None = None) -> DataFrame:
    """``(path, text)``: every ``suffix`` file below ``root``, whole and unchanged.

    ``path`` is ``path_prefix`` plus the file's path relative to ``root``.
    Files are decoded as UTF-8; empty files give empty text.
    """
    bound_batches(spark)
    # Spread the files over tasks by path. The count is explicit, since adaptive
    # execution sees only the short paths and would read all files in one task.
    files = list_files(spark, root, suffix).repartition(read_tasks or READ_TASKS, "rel_path")
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("text", T.StringType())])

    def read(batches):
        filesystem, _ = _fs_and_path(root)
        for pdf in batches:
            paths, texts, n_chars = [], [], 0
            for path, rel_path in zip(pdf["path"], pdf["rel_path"]):
                with filesystem.open_input_stream(path) as stream:
                    texts.append(stream.read().decode("utf-8"))
                paths.append(path_prefix + rel_path)
                n_chars += len(texts[-1])
                if n_chars >= READ_CHARS:
                    yield pd.DataFrame({"path": paths, "text": texts})
                    paths, texts, n_chars = [], [], 0
            if paths:
                yield pd.DataFrame({"path": paths, "text": texts})

    return files.mapInPandas(read, schema)
