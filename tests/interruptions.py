"""Fault injection that simulates a cluster failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from salelens.sources.folders import Folder


@contextmanager
def stopping_at(table: str, load: int | None = None) -> Iterator[None]:
    """Inject a failure just before a load is committed, and assert that the wrapped job raises it.

    Applies to tables whose path contains `table`. If `load` is given, only the commit of that load fails.
    """
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if f"/{table}" in folder.path and (load is None or new_name == f"load={load}"):
            raise InterruptedError("stopped by the test")
        original_rename(folder, name, new_name)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(Folder, "rename", rename_or_fail)
        yield
