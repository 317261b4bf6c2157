"""A sender that drops each batch as one JSON-lines file into a landing folder.

Useful when the external store loads from files (an object-store landing
zone, a bulk loader's spool folder). The file name holds the partition, a digest
of the batch's content, and how often this task has sent that content: a task
that runs again rewrites the same files, and equal batches each keep their own. Files are written from the
executors through ``pyarrow.fs``, which opens local, HDFS and object-store
paths.
"""

from __future__ import annotations


def folder_sender(folder: str, prefix: str = "batch-"):
    """A ``send(rows)`` callable writing ``<folder>/<prefix><partition>-<digest>-<times>.jsonl``; returns the file name.

    The callable is a closure, so it travels to executors by value.
    """
    folder = folder.rstrip("/")
    times: dict[str, int] = {}

    def send(rows: list[dict]) -> str:
        import hashlib
        import json

        import pyarrow.fs as pafs
        from pyspark import TaskContext

        context = TaskContext.get()
        part = context.partitionId() if context else 0
        body = "".join(json.dumps(r, default=str, sort_keys=True) + "\n" for r in rows).encode()
        digest = hashlib.sha1(body).hexdigest()
        times[digest] = times.get(digest, 0) + 1
        name = f"{prefix}{part:06d}-{digest}-{times[digest]}.jsonl"
        fs, base = pafs.FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(f"{base}/{name}") as out:
            out.write(body)
        return name

    return send
