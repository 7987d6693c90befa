"""Running several jobs in one application."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.streaming import StreamingQuery

# How many jobs catch up at a time.
MAX_CONCURRENT_CATCH_UP_JOBS = 16

log = logging.getLogger(__name__)


def run_concurrently(
    jobs: Mapping[str, Callable[[], StreamingQuery]], keep_running: bool = False
) -> None:
    """Start the named jobs side by side and wait for all of them.

    Jobs that `keep_running` all start at once; jobs that catch up and stop take turns. A job
    that fails stops no other. Failures are logged at once and raised together at the end.
    """

    def run(name: str) -> None:
        try:
            jobs[name]().awaitTermination()
        except Exception:
            log.exception("job %s failed", name)
            raise

    with ThreadPoolExecutor(
        max(1, len(jobs)) if keep_running else MAX_CONCURRENT_CATCH_UP_JOBS
    ) as pool:
        outcomes = {name: pool.submit(run, name) for name in jobs}
    failures = {
        name: error for name, done in outcomes.items() if (error := done.exception())
    }
    if failures:
        raise ExceptionGroup(
            f"jobs failed: {', '.join(failures)}", list(failures.values())
        )
