"""Retry steps after transient failures, such as late-arriving input."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from time import sleep
from typing import TypeVar

from starloom.errors import DataError

Result = TypeVar("Result")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    retries: int = 3
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run an idempotent step with retries. A `DataError` is permanent and is not retried."""
        for _ in range(self.retries):
            try:
                return step()
            except DataError:
                raise
            except Exception:
                logger.warning(
                    "%s failed; trying again in %s", name, self.delay, exc_info=True
                )
                sleep(self.delay.total_seconds())
        return step()


# Short delay for interactive runs.
FAST_RETRY_POLICY = RetryPolicy(delay=timedelta(seconds=1))
