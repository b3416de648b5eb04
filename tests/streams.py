"""Helpers to replay a table as a stream of files."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq


def split_table(source: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    """Write ``source`` as ``parts`` Parquet files in ``folder`` with increasing modification times."""
    table = pq.read_table(source)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    now = time.time() - 1000
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def stage(paths: list[str], folder: str, upto: int) -> None:
    """Make the first ``upto`` files visible in ``folder`` (a stream's input folder)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
