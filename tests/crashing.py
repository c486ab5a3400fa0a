"""Fault injection that fails a job after a table's files are written but before they are committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from barsmith.storage.files import Folder


class Crash(Exception):
    """Simulated crash of the whole application."""


@contextmanager
def crash_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Allow the first ``after`` commits to tables whose path contains ``table``, then fail the rest."""
    original_create_text = Folder.create_text
    commit_counter = count()

    def create_or_crash(folder: Folder, name: str, text: str) -> None:
        if f"/{table}/" in folder.path and next(commit_counter) >= after:
            raise Crash(table)
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_or_crash):
        yield
