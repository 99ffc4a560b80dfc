"""Trigger and rate limit options for streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. Neither affects its output.

    Attributes:
        interval: Trigger interval, such as '1 minute'. If set, the job runs until it is stopped.
            Otherwise it processes all available data and returns.
        files_per_batch: Maximum number of files per batch, to process a backlog incrementally.
    """

    interval: str | None = None
    files_per_batch: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()
