"""Fault injection for failing a job at a specific step."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised by a test to simulate a failure."""


def inject_failure(
    target: object, method_name: str, afterwards: bool = False
) -> AbstractContextManager:
    """Patch a method to raise :class:`InjectedFailure`, running it first if ``afterwards`` is set."""
    original_method = getattr(target, method_name)

    def fail(*args: object, **kwargs: object) -> None:
        if afterwards:
            original_method(*args, **kwargs)
        raise InjectedFailure

    return patch.object(target, method_name, fail)
