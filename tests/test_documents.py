"""Reading a documentation folder: hidden-looking names, empty files, exact text.

The files and their contents are made up for the tests.
"""

import os

from pyspark.sql import functions as F
from parley.sources import documents
from parley.sources.documents import read_documents


def test_folder_reader_keeps_every_markdown_file_whole(spark, scratch):
    files = {"docs/_intro.md": "x\n", "docs/empty.md": "", "docs/a/b/c.md.md": "é\r\n\n",
             "docs/skip.MD": "no", "docs/skip.txt": "no", "top.md": "CJK 文字"}
    for rel, text in files.items():
        full = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    got = {r.path: r.text for r in read_documents(spark, scratch).collect()}
    assert got == {"../../../" + k: v for k, v in files.items() if k.endswith(".md")}


def test_many_files_are_read_by_several_tasks_in_small_frames(spark, scratch, monkeypatch):
    monkeypatch.setattr(documents, "READ_CHARS", 100)
    os.makedirs(os.path.join(scratch, "many"))
    for i in range(60):
        with open(os.path.join(scratch, "many", f"{i}.md"), "w", encoding="utf-8") as fh:
            fh.write(f"{i} " * 30)
    rows = read_documents(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert {r.path: r.text for r in rows} == {f"../../../many/{i}.md": f"{i} " * 30 for i in range(60)}
    assert len({r.task for r in rows}) > 10
