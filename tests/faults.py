"""Fault injection for interrupting a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from meterline.sources import folders


@contextmanager
def stop_at_rename(into: str) -> Iterator[None]:
    """Interrupt the enclosed job just before a rename whose target path contains `into`."""
    original_rename = folders.rename

    def rename_or_raise(spark, source: str, target: str) -> None:
        if into in target:
            raise InterruptedError(target)
        original_rename(spark, source, target)

    with patch.object(folders, "rename", rename_or_raise), pytest.raises(
        InterruptedError
    ):
        yield
