"""Identify data outside the retention window. Deletion is left to the warehouse owner."""

from __future__ import annotations

import re
from collections.abc import Iterable

from offerhouse.sources.files import HadoopPath
from offerhouse.sources.store import COMMIT_NO, TableStore


def find_expired_dirs(stores: Iterable[TableStore], keep_commits: int) -> list[str]:
    """Return directories not referenced by the last ``keep_commits`` commits of any store.

    These contain replaced tables and orphaned output from failed jobs. Writes that can still be
    committed are excluded. Stores may reference each other's directories, so pass all of a
    warehouse's stores in a single call.
    """
    if keep_commits < 1:
        raise ValueError("at least the newest commit must be kept")
    candidate_dirs, referenced_dirs = set(), set()
    for store in stores:
        latest_commit_no = store.snapshot().commit_no
        for path in HadoopPath(store.spark, store.root).glob(f"*/{COMMIT_NO}=*/*"):
            if int(re.findall(rf"/{COMMIT_NO}=(\d+)/", path)[-1]) <= latest_commit_no:
                candidate_dirs.add(path)
        for commit_no in range(
            latest_commit_no, max(latest_commit_no - keep_commits, 0), -1
        ):
            snapshot = store.snapshot(commit_no)
            paths = (
                path for table in snapshot.tables for path in snapshot.folders(table)
            )
            referenced_dirs.update(
                HadoopPath(store.spark, path).qualified() for path in paths
            )
    return sorted(candidate_dirs - referenced_dirs)
