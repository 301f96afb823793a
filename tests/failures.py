"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch ``method`` to raise after ``after_calls`` successful calls, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count()

    def inject_failure(*args):
        if next(call_counter) >= after_calls:
            raise OSError("stopped by the test")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def stopped_after(owner: type, method: str) -> Iterator[None]:
    """Patch ``method`` to raise as soon as its first call completes, and assert that the block fails."""
    original = getattr(owner, method)

    def inject_failure(*args):
        original(*args)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
