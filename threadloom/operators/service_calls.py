"""Call an external service for each row of a DataFrame, without slow or failed calls blocking the rest."""

import threading
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes a text and returns the service's response. Must be thread-safe, as it is called concurrently.
Service = Callable[[str], str]

# A call's response text and failure code; at most one of them is set.
Outcome = tuple[str | None, str | None]

# Approximate limit on the hung calls a task can leave running per concurrency slot.
HUNG_CALLS_PER_SLOT = 4

_THREAD_NAME = "threadloom-service-call"


def call_service(
    df: DataFrame, service: Service, concurrency: int, timeout: float
) -> DataFrame:
    """Send the ``body`` of each ``(id, body)`` row to ``service`` and return ``(id, reply_text, failure)``.

    Each task runs ``concurrency`` calls at a time, each limited to ``timeout`` seconds. Failure codes are
    ``no_text`` (null or empty body), ``timeout``, ``io_error``, ``scorer_error`` (any other exception) and
    ``malformed`` (non-string response). If hung calls use up the thread limit, the remaining rows in the
    batch also fail with ``timeout``, so an unresponsive service cannot exhaust the worker's resources.
    """
    if concurrency < 1 or timeout <= 0:
        raise ValueError("concurrency and timeout must be positive")
    process_batches = partial(
        _call_in_batches, service=service, concurrency=concurrency, timeout=timeout
    )
    return df.select("id", "body").mapInArrow(
        process_batches, "id string, reply_text string, failure string"
    )


def _call_in_batches(
    batches: Iterator[pa.RecordBatch],
    service: Service,
    concurrency: int,
    timeout: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        outcomes = call_concurrently(
            batch["body"].to_pylist(), service, concurrency, timeout
        )
        responses, failures = (
            pa.array([outcome[i] for outcome in outcomes], pa.string()) for i in (0, 1)
        )
        yield pa.record_batch(
            {"id": batch["id"], "reply_text": responses, "failure": failures}
        )


def call_concurrently(
    texts: Sequence[str | None], service: Service, concurrency: int, timeout: float
) -> list[Outcome]:
    """Call ``service`` for each text using a shared work queue, so a slow call blocks only its own thread."""
    pending = deque(range(len(texts)))
    finished = threading.Event()
    deadlines: dict[int, float] = {}
    outcomes: dict[int, Outcome] = {}

    def record_outcome(index: int, outcome: Outcome) -> bool:
        """Record an outcome unless the row already has one, since a response can race with its timeout."""
        is_first = deadlines.pop(index, None) is not None
        if is_first:
            outcomes[index] = outcome
        if len(outcomes) == len(texts):
            finished.set()
        return is_first

    def run_worker() -> None:
        while True:
            try:
                index = pending.popleft()
            except IndexError:
                return
            deadlines[index] = time.monotonic() + timeout
            if not record_outcome(index, _call(service, texts[index])):
                return

    def try_start_worker() -> bool:
        """Start a thread if under the limit. Hung threads from earlier batches and tasks count, as they cannot be killed."""
        has_capacity = (
            sum(thread.name == _THREAD_NAME for thread in threading.enumerate())
            < max_threads
        )
        if has_capacity:
            threading.Thread(target=run_worker, name=_THREAD_NAME, daemon=True).start()
        return has_capacity

    max_threads = concurrency * (1 + HUNG_CALLS_PER_SLOT)
    active_workers = sum(
        try_start_worker() for _ in range(min(concurrency, len(texts)))
    )
    while active_workers and not finished.wait(timeout / 10):
        for index, deadline in deadlines.copy().items():
            if (
                time.monotonic() > deadline
                and record_outcome(index, (None, "timeout"))
                and not try_start_worker()
            ):
                active_workers -= 1
    return [
        outcomes.get(index, (None, "timeout" if text else "no_text"))
        for index, text in enumerate(texts)
    ]


def _call(service: Service, text: str | None) -> Outcome:
    if not text:
        return None, "no_text"
    try:
        response = service(text)
    except TimeoutError:
        return None, "timeout"
    except OSError:
        return None, "io_error"
    except Exception:
        return None, "scorer_error"
    return (response, None) if isinstance(response, str | None) else (None, "malformed")
