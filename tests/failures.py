"""Fault injection: fail a job after its rows are written but before they are committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallyhouse.sources.folders import Folder


class StoppedError(Exception):
    pass


@contextmanager
def stop_at_commit(number: int):
    """Raise `StoppedError` on commit `number` (1-based), letting earlier commits succeed."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) == number:
            raise StoppedError
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        yield
