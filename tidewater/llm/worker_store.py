"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

_NAME = "tidewater_worker_store"


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """The value that an earlier task of this worker made for ``key``, or a new one.

    Spark runs many tasks in one worker process, but ships functions by value,
    so the variables of their modules begin anew with each task. This store is a
    module of its own that no task ships. It holds one value per kind of key:
    vocabularies and caches with a limit, never data of a job.
    """
    store = sys.modules.setdefault(_NAME, ModuleType(_NAME)).__dict__.setdefault("values", {})
    if key not in store:
        store[key] = make()
    return store[key]
