"""Fault injection: simulate a job failure immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tillsift.sources.filesystem import Location


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(number: int, *, committed: bool = False) -> Iterator[None]:
    """Raise `Stopped` before commit `number` (1-based), or after it if `committed` is true."""
    original_create = Location.create
    commit_counter = count(1)

    def create_or_stop(location: Location, text: str) -> None:
        should_stop = next(commit_counter) == number
        if committed or not should_stop:
            original_create(location, text)
        if should_stop:
            raise Stopped

    with patch.object(Location, "create", create_or_stop):
        yield
