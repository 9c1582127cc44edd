"""Inject a crash after a table's data files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from shoptrail.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_before_commit(table: str) -> Iterator[None]:
    """Fail every commit to the named folder table, except the one that creates it."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}") and folder.names("_commits"):
            raise SimulatedCrash(table)
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_crash):
        yield
