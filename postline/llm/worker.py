"""State that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa


def _held() -> dict[str, Any]:
    # The functions of a task are unpickled anew each time; a module stays.
    return sys.modules.setdefault("postline_worker_state", types.ModuleType("postline_worker_state")).__dict__


def forget() -> None:
    """Drop what the worker holds, before a task that needs the memory itself."""
    _held().pop("latest", None)
    pa.default_memory_pool().release_unused()


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when this worker first asked for ``key``.

    Only the latest state is held, so a worker that goes on to another job
    doesn't keep the memory of the one before.
    """
    held = _held()
    if "latest" not in held or held["latest"][0] != key:
        held.pop("latest", None)
        held["latest"] = (key, make())
    return held["latest"][1]
