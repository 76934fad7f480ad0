"""Model client wrappers that record calls and memory usage to files so tests can inspect executor activity."""

import json
import time
import tracemalloc
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark import TaskContext
from pyspark.sql import Row, SparkSession

from gripewatch.tagging.calls import CallLog, CallPolicy
from gripewatch.tagging.clients import Client, ClientFactory, Request, ServiceError
from gripewatch.tagging.keywords import KeywordRules
from gripewatch.tagging.tagger import Tagger
from tests.rows import RULES, Record

KEYWORDS = KeywordRules(
    tuple(Row(**rule) for rule in sorted(RULES, key=lambda rule: rule["rule_no"]))
)


@dataclass(frozen=True)
class RecordingClientFactory:
    """Client factory that wraps `inner` and records each call. After `budget` calls, requests fail with a 401."""

    folder: Path
    inner: ClientFactory = KEYWORDS.client
    budget: int | None = None

    def __call__(self) -> Client:
        client = self.inner()

        def record_call(request: Request) -> str:
            if self.budget is not None and len(self.calls) >= self.budget:
                raise ServiceError(401)
            log_entry = {
                **request._asdict(),
                "at": time.monotonic(),
                "task": TaskContext.get().taskAttemptId(),
            }
            with (self.folder / f"calls-{log_entry['task']}.jsonl").open("a") as file:
                print(json.dumps(log_entry), file=file)
            return client(request)

        return record_call

    @property
    def calls(self) -> list[Record]:
        """All calls recorded so far."""
        return [
            json.loads(line)
            for file in self.folder.glob("calls-*.jsonl")
            for line in file.read_text().splitlines()
        ]

    @property
    def sent_ids(self) -> list[str]:
        """All review ids sent so far, including duplicates, sorted lexicographically."""
        return sorted(
            review_id for call in self.calls for review_id in call["review_ids"]
        )

    def tagger(self, spark: SparkSession, **overrides: Any) -> Tagger:
        """Build a tagger that uses this factory with no backoff and writes its call log under the same directory."""
        policy = CallPolicy(concurrency=2, pause_seconds=0)
        return Tagger(
            self,
            CallLog(spark, str(self.folder / "log")),
            **{"policy": policy, **overrides},
        )


@dataclass(frozen=True)
class MemoryTrackingClientFactory:
    """Client factory that records each task's peak Python memory allocation, in bytes, up to its first call."""

    folder: Path

    def __call__(self) -> Client:
        client = KEYWORDS.client()
        tracemalloc.start()

        def record_peak_memory(request: Request) -> str:
            if tracemalloc.is_tracing():
                _, peak_bytes = tracemalloc.get_traced_memory()
                tracemalloc.stop()
                (self.folder / f"peak-{TaskContext.get().taskAttemptId()}").write_text(
                    str(peak_bytes)
                )
            return client(request)

        return record_peak_memory

    @property
    def peak(self) -> int:
        """The highest peak memory allocation across all tasks, in bytes."""
        return max(int(file.read_text()) for file in self.folder.glob("peak-*"))
