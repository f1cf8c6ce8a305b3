"""Fault injection helpers for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stopping_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` instead of running if its positional arguments satisfy ``when``."""
    original = getattr(owner, method)

    def crash_or_call(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_or_call):
        yield
