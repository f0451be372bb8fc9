"""One file per recommendation document, written by the executors.

Spark's writers name their own part files, while readers of recommendations
expect ``recommendations/<market>/<YYYY-MM-DD>.json``. Each task therefore writes
its documents itself through Arrow's file-system layer, which speaks to local
disks and cloud stores alike; re-writing a day replaces its file.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame


def write_documents(docs: DataFrame, root: str, content: str = "json") -> DataFrame:
    """Writes each row's ``content`` to ``root/<path>`` and returns ``path, n_bytes`` per file (lazy)."""
    target = root.rstrip("/")

    def write(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(target)
        for pdf in batches:
            sizes = []
            for rel, text in zip(pdf["path"], pdf[content]):
                full = f"{base}/{rel}"
                filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
                data = text.encode("utf-8")
                with filesystem.open_output_stream(full) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "n_bytes": pd.Series(sizes, dtype="int64")})

    return docs.select("path", content).mapInPandas(write, "path string, n_bytes long")
