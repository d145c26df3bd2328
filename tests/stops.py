"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from flagfall.sources.files import Location


@contextmanager
def stopped_before(path_end: str) -> Iterator[None]:
    """Inject a failure before a rename to a path ending in `path_end`, and assert that the enclosed job raises it."""
    original_rename = Location.rename_to

    def rename_or_fail(source: Location, target: Location) -> None:
        if target.uri.endswith(path_end):
            raise InterruptedError("stopped by the test")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "rename_to", rename_or_fail)
        yield
