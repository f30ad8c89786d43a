"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stop_after_commits(commits: int) -> Iterator[None]:
    """Inject a failure right after ``commits`` file table writes and assert that the job raises."""
    original_save = DataFrameWriter.save
    commit_counter = count(1)

    def save_then_fail(*args, **kwargs):
        original_save(*args, **kwargs)
        if next(commit_counter) == commits:
            raise OSError("stopped by the test")

    with (
        mock.patch.object(DataFrameWriter, "save", save_then_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
