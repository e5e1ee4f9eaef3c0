"""Run the daily metrics stream continuously, restarting on failure and reporting trips dropped as late."""

import logging
import time
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from spokeline.analytics.results import RESULT_TOPICS, ResultTopics
from spokeline.sources.topics import INPUT_TOPIC, Broker, TopicSource
from spokeline.streaming.daily import LATE_TRIPS, daily_metrics
from spokeline.streaming.runtime import NO_GRACE, ResultTopic, StreamJob

log = logging.getLogger(__name__)

SAVE_INTERVAL = "3 seconds"

_POLL_SECONDS = 0.2


class LiveDailyMetrics:
    """Supervises the daily metrics stream. Use it as a context manager and call `run`.

    A failed query restarts from its checkpoint with exponential backoff. The last error is raised after
    more than `max_restarts` failures with no completed batch in between. Each batch reports its dropped
    trips to `late_feed`, by date, before it is committed.
    `jobs.recompute.correct_late_days` republishes the affected days.
    """

    def __init__(
        self,
        source: TopicSource,
        sink: Broker,
        job: StreamJob,
        input_topic: str = INPUT_TOPIC,
        topics: ResultTopics = RESULT_TOPICS,
        grace: str = NO_GRACE,
        thousands_separator: str = "",
        late_feed: ResultTopic | None = LATE_TRIPS,
        max_restarts: int = 5,
        pause_seconds: float = 1.0,
    ):
        job = replace(job, every=job.every or SAVE_INTERVAL)
        self._start = partial(
            daily_metrics,
            source,
            sink,
            job,
            input_topic,
            topics,
            grace,
            thousands_separator,
            late_feed,
        )
        self._max_restarts = max_restarts
        self._pause_seconds = pause_seconds
        self._query: StreamingQuery | None = None
        self._failures_in_a_row = 0
        self.restarts = 0

    def __enter__(self) -> "LiveDailyMetrics":
        self._query = self._start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._query.stop()

    def run(self, until: Callable[[], bool] = lambda: False) -> None:
        """Supervise the stream until the condition holds or the stream is stopped."""
        while not until():
            try:
                if self._query.awaitTermination(_POLL_SECONDS):
                    break
            except StreamingQueryException as error:
                self._recover(error)

    def catch_up(self) -> None:
        """Supervise the stream until all existing messages are processed and their closed days are published."""
        requested_at = datetime.now(timezone.utc)

        def is_caught_up() -> bool:
            progress = self._query.lastProgress
            return (
                progress is not None
                and progress.numInputRows == 0
                and datetime.fromisoformat(progress.timestamp) >= requested_at
            )

        self.run(until=is_caught_up)

    def _recover(self, error: StreamingQueryException) -> None:
        if any(
            "addBatch" in progress.durationMs for progress in self._query.recentProgress
        ):
            self._failures_in_a_row = 0
        if self._failures_in_a_row >= self._max_restarts:
            raise error
        backoff_seconds = self._pause_seconds * 2**self._failures_in_a_row
        log.warning(
            "The daily results stream failed and restarts in %.1f s: %s",
            backoff_seconds,
            error,
        )
        time.sleep(backoff_seconds)
        self._failures_in_a_row += 1
        self.restarts += 1
        self._query = self._start()
