"""Fault injection for simulating a process crash at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

_INTERRUPT_MESSAGE = "stopped by the test"


@contextmanager
def interrupted(owner: type, method: str, after_it: bool = False) -> Iterator[None]:
    """Patch ``method`` to raise an error and assert that the block fails with it.

    If ``after_it`` is true, the original method runs before the error is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after_it:
            original(*args, **kwargs)
        raise RuntimeError(_INTERRUPT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INTERRUPT_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
