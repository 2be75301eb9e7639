"""Fault injection helpers that simulate a crash partway through a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into the given call of a method and assert that the block raises it.

    The error is raised just before the original method runs, or just after if ``after`` is set.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
