"""The run log, which tracks the open batch and each job's status, bookmark and row counts.

Each state change is appended as a new one-line JSON file. Nothing is updated in place, so a run in
a new process recovers the exact state of the previous run. The caller is responsible for scheduling.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.functions.text import escape_glob, quote_identifier
from quaymart.schemas import BATCH_LOG, JOB_CONFIG, conform, to_ddl, empty_table_sql
from quaymart.session import run_concurrently
from quaymart.sources.files import Folder

# A batch moves from STARTED to COMPLETE. A job moves from RUNNING to COMPLETE or ERROR; a job
# marked RESTART resumes from its bookmark with status RESTARTED.
STARTED = "STARTED"
RUNNING = "RUNNING"
COMPLETE = "COMPLETE"
ERROR = "ERROR"
RESTART = "RESTART"
RESTARTED = "RESTARTED"

NO_BOOKMARK = "NULL"

logger = logging.getLogger(__name__)


class RunRefused(RuntimeError):
    """Raised when an operation is not allowed in the run log's current state."""


class JobStoppedError(RuntimeError):
    """Raised when a job reaches its `stop_at` bookmark."""


class Step(NamedTuple):
    """An idempotent job step. `run` may return row counts to record in the log."""

    bookmark: str
    run: Callable[[], Mapping[str, int] | None]


@dataclass(frozen=True)
class RunLogEntry:
    """The state of a job attempt. `event` numbers the job's state changes within its batch."""

    phase: str
    batch_id: int
    job_id: int
    job_name: str
    run_date: str
    run_time: str
    status: str
    strt_tms: str
    end_tms: str | None = None
    error_message: str = ""
    bookmark: str = NO_BOOKMARK
    counts: dict[str, int] = field(default_factory=dict)
    attempt: int = 1
    event: int = 0


class RunLog:
    """The run log for one phase. Job IDs start at 1, and job 1 represents the batch itself."""

    def __init__(self, spark: SparkSession, path: str, phase: str, jobs: Sequence[str]):
        self.spark = spark
        self.phase = phase
        self.jobs = list(jobs)
        self._folder = Folder(spark, path)

    def job_id(self, job: str) -> int:
        job_names = [name.lower() for name in self.jobs]
        if job.lower() not in job_names:
            raise RunRefused(
                f"{job} is not a registered job; choose from {', '.join(self.jobs)}"
            )
        return job_names.index(job.lower()) + 1

    def newest_batch(self) -> "Batch | None":
        entries = (
            self.latest_entry(int(name), 1) for name in reversed(self._folder.names())
        )
        return next((Batch(self, entry) for entry in entries if entry), None)

    def unfinished_batch(self) -> "Batch | None":
        batch = self.newest_batch()
        return batch if batch and batch.is_open else None

    def open_batch(
        self, as_of: date, run_time: datetime, min_batch_id: int = 1
    ) -> "Batch":
        latest = self.newest_batch()
        if latest and latest.is_open:
            raise RunRefused(
                f"{self.phase} batch {latest.id} for {latest.as_of} is still open"
            )
        batch_id = max(min_batch_id, latest.id + 1 if latest else 1)
        entry = RunLogEntry(
            self.phase,
            batch_id,
            1,
            self.jobs[0],
            str(as_of),
            run_time.isoformat(),
            STARTED,
            _now(),
        )
        return Batch(self, self.record(entry))

    def open_or_continue(
        self, as_of: date, run_time: datetime, min_batch_id: int = 1
    ) -> "Batch":
        """Resume the unfinished batch for `as_of` with its original run time, or open a new batch."""
        batch = self.unfinished_batch()
        return (
            batch
            if batch and batch.as_of == as_of
            else self.open_batch(as_of, run_time, min_batch_id)
        )

    def latest_entry(self, batch_id: int, job_id: int) -> RunLogEntry | None:
        folder = _job_folder(batch_id, job_id)
        event_files = self._folder.names(folder)
        return (
            RunLogEntry(**self._folder.read_json(f"{folder}/{event_files[-1]}"))
            if event_files
            else None
        )

    def record(self, entry: RunLogEntry, **changes) -> RunLogEntry:
        """Append a job's next state. Fails if a concurrent run has already recorded one."""
        entry = replace(entry, event=entry.event + 1, **changes)
        self._folder.write_json(
            f"{_job_folder(entry.batch_id, entry.job_id)}/{entry.event:05d}.json",
            asdict(entry),
        )
        logger.info(
            "batch %d: %s %s at %s",
            entry.batch_id,
            entry.job_name,
            entry.status,
            entry.bookmark,
        )
        return entry

    def read(self) -> DataFrame:
        """Return one row per job attempt with its latest state and `counts`."""
        return self.spark.sql(self.as_sql())

    def as_sql(self) -> str:
        """Return the SQL query behind `read`. It runs in any session and picks up later entries."""
        schema = {**BATCH_LOG, "counts": "map<string,bigint>", "attempt": "int"}
        if not self._folder.exists():
            return empty_table_sql(schema)
        return f"""
            SELECT last.* FROM (
                SELECT max_by(struct({", ".join(f"entry.{name}" for name in schema)}), entry.event) AS last
                FROM (
                    SELECT from_json(value, '{to_ddl({**schema, "event": "int"})}') AS entry
                    FROM text.{quote_identifier(escape_glob(self._folder.full_path))} WITH ('recursiveFileLookup' = 'true')
                )
                GROUP BY entry.batch_id, entry.job_id, entry.attempt
            )
        """

    def registered_jobs(self) -> DataFrame:
        jobs_df = self.spark.range(1).select(
            F.posexplode(F.lit(self.jobs)).alias("index", "job_name")
        )
        return conform(
            jobs_df.withColumns(
                {"job_id": F.col("index") + 1, "phase": F.lit(self.phase)}
            ),
            JOB_CONFIG,
        )


class Batch:
    """A single batch of a phase. All of its jobs share the same business date and run time."""

    def __init__(self, run_log: RunLog, entry: RunLogEntry):
        self._log = run_log
        self._entry = entry
        self.id = entry.batch_id
        self.as_of = date.fromisoformat(entry.run_date)
        self.run_time = datetime.fromisoformat(entry.run_time)

    @property
    def is_open(self) -> bool:
        return self._entry.status != COMPLETE

    def entry(self, job: str) -> RunLogEntry | None:
        return self._log.latest_entry(self.id, self._log.job_id(job))

    def status(self, job: str) -> str | None:
        entry = self.entry(job)
        return entry.status if entry else None

    def run(self, job: str, steps: Sequence[Step], stop_at: str | None = None) -> None:
        """Run a job, recording a bookmark after each step or the error if a step fails."""
        entry = self._begin(job)
        bookmarks = [NO_BOOKMARK, *(step.bookmark for step in steps)]
        try:
            for step in steps[bookmarks.index(entry.bookmark) :]:
                counts = {**entry.counts, **(step.run() or {})}
                entry = self._log.record(entry, bookmark=step.bookmark, counts=counts)
                if step.bookmark == stop_at:
                    raise JobStoppedError(f"{job} was told to stop at {stop_at}")
        except Exception as error:
            self._log.record(
                entry,
                status=ERROR,
                end_tms=_now(),
                error_message=_summarise_error(error),
            )
            raise
        self._log.record(entry, status=COMPLETE, bookmark=COMPLETE, end_tms=_now())

    def run_pending(
        self,
        jobs: Mapping[str, Sequence[Step]],
        stop_at: Mapping[str, str] | None = None,
    ) -> None:
        """Run independent jobs concurrently, skipping any that are already complete."""
        stop_points = stop_at or {}
        pending = [job for job in jobs if self.status(job) != COMPLETE]
        run_concurrently(
            self._log.spark,
            [
                partial(self.run, job, jobs[job], stop_points.get(job))
                for job in pending
            ],
        )

    def mark_restart(self, job: str) -> None:
        """Mark a stopped job so its next run resumes after its bookmark instead of starting over."""
        entry = self.entry(job)
        if entry is None or entry.status in (STARTED, COMPLETE):
            raise RunRefused(f"{job} has not stopped part-way in batch {self.id}")
        self._log.record(entry, status=RESTART)

    def close(self, force: bool = False) -> None:
        unfinished_jobs = [
            job
            for job in self._log.jobs[1:]
            if self.status(job) not in (None, COMPLETE)
        ]
        if unfinished_jobs and not force:
            raise RunRefused(
                f"batch {self.id} has unfinished jobs: {', '.join(unfinished_jobs)}"
            )
        self._entry = self._log.record(
            self._entry, status=COMPLETE, bookmark=COMPLETE, end_tms=_now()
        )

    def _begin(self, job: str) -> RunLogEntry:
        last_entry = self.entry(job)
        if last_entry and last_entry.status in (STARTED, COMPLETE):
            raise RunRefused(f"{job} is already {last_entry.status} in batch {self.id}")
        if not self.is_open:
            raise RunRefused(f"batch {self.id} is closed")
        if last_entry and last_entry.status == RESTART:
            return self._log.record(last_entry, status=RESTARTED, end_tms=None)
        attempt, event = (
            (last_entry.attempt + 1, last_entry.event) if last_entry else (1, 0)
        )
        new_entry = replace(
            self._entry,
            job_id=self._log.job_id(job),
            job_name=job,
            attempt=attempt,
            event=event,
        )
        return self._log.record(new_entry, status=RUNNING, strt_tms=_now())


def _job_folder(batch_id: int, job_id: int) -> str:
    return f"{batch_id:010d}/{job_id}"


def _now() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


def _summarise_error(error: Exception) -> str:
    first_lines = str(error).strip().splitlines()[:2]
    return " ".join([f"{type(error).__name__}:", *first_lines])
