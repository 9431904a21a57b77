"""Shared batch job lifecycle: input validation, output read-back verification and acceptance status.

A job writes its tables to `<output>/tables` and its audit logs to `<output>/logs/<job>`.
"""

import json
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, lit, struct

from tillmark.errors import AcceptanceError, InputError
from tillmark.functions.hashing import fingerprint
from tillmark.functions.lines import eligibility_faults
from tillmark.session import ActionPool
from tillmark.sources.filesystem import SharedPath
from tillmark.sources.schemas import TABLE_SCHEMAS
from tillmark.sources.sinks import format_key_values, write_table
from tillmark.sources.tables import (
    READ_FAILURES,
    coerced_values,
    conform_to_schema,
    create_local_dataframe,
    read_raw_table,
    read_table,
)

OUTPUT_SCHEMA = (
    "file_path string, size_bytes bigint, readable boolean, row_count bigint, column_count int,"
    " fingerprint string, status string"
)
CHECK_SCHEMA = "check_id string, condition string, status string"

# Row-level validation by input table. Each validator returns the conditions that flag invalid rows.
ROW_VALIDATORS = {"eligible_lines": eligibility_faults}


@dataclass(frozen=True)
class Baseline:
    """Expected or observed table statistics. None means unspecified."""

    rows: int | None = None
    customers: int | None = None
    fingerprint: str | None = None

    def missed_by(self, actual: "Baseline") -> list[str]:
        expected = {
            name: value for name, value in asdict(self).items() if value is not None
        }
        return [
            f"{name} {getattr(actual, name)} instead of {value}"
            for name, value in expected.items()
            if getattr(actual, name) != value
        ]


Baselines = Mapping[str, Baseline]
TableOrBuilder = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Output:
    """Statistics collected by reading back an output table."""

    file_path: str
    size_bytes: int
    readable: bool
    row_count: int | None
    column_count: int
    fingerprint: str | None
    status: str


@dataclass(frozen=True)
class Acceptance:
    """Baselines for the input and output tables of an accepted run."""

    inputs: dict[str, Baseline]
    outputs: dict[str, Baseline]


def _baseline_aggregates(
    table: DataFrame, count_customers: bool = False
) -> list[Column]:
    customer_count = count_distinct("customer_id") if count_customers else lit(None)
    return [F.count("*"), customer_count, fingerprint(table.columns)]


def measure(table: DataFrame) -> Baseline:
    """Compute a table's row count and fingerprint in a single scan."""
    return Baseline(*table.agg(*_baseline_aggregates(table)).first())


def tables_folder(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}/tables"


def read_acceptance(
    spark: SparkSession, output_dir: str, job: str
) -> Acceptance | None:
    """Return the acceptance record of the job's last run in `output_dir`, or None if it was not accepted."""
    path = SharedPath(spark, output_dir) / "logs" / job / "acceptance.json"
    try:
        record = json.loads(path.read_text()) if path.exists() else None
    except json.JSONDecodeError:
        # The run was interrupted while writing the record.
        return None
    if record is None:
        return None
    return Acceptance(
        **{
            key: {name: Baseline(**stats) for name, stats in record[key].items()}
            for key in record
        }
    )


def _status(passed: bool) -> str:
    return "PASS" if passed else "FAIL"


class JobRun:
    """A single job run. Use as a context manager so the execution log is written even on failure."""

    def __init__(
        self, spark: SparkSession, job: str, input_dir: str, output_dir: str
    ) -> None:
        self.spark = spark
        self.job = job
        self.input_dir = input_dir
        self.root = SharedPath(spark, output_dir)
        self.logs = self.root / "logs" / job
        self.pool = ActionPool(spark)
        self.inputs: dict[str, Baseline] = {}
        self.coerced: dict[str, dict[str, int]] = {}
        self.checks: list[tuple[str, str, str]] = []
        self._outputs: dict[str, Output] = {}
        self._pending: list[Future] = []
        self._reads_own_tables = (self.root / "tables").absolute() == SharedPath(
            spark, input_dir
        ).absolute()
        self._started = datetime.now(UTC)

    def __enter__(self) -> "JobRun":
        # Invalidate the previous acceptance record, since its tables are about to be overwritten.
        self._record({"status": "RUNNING"})
        return self

    def __exit__(self, kind, exc, traceback) -> None:
        self.pool.shutdown(cancel_futures=True)
        error = kind and f"{kind.__name__}: {' '.join(str(exc).split())}"
        log = {
            "job": self.job,
            "input": self.input_dir,
            "status": _status(exc is None),
            "started_utc": self._started.isoformat(),
            "finished_utc": datetime.now(UTC).isoformat(),
            "exception": error,
        }
        (self.logs / "execution_log.txt").write_text(format_key_values(log))
        if error:
            self._record(
                {
                    "status": "FAIL",
                    "failed_checks": ", ".join(self._failed()),
                    "error": error,
                }
            )

    def open(
        self,
        *tables: str,
        baselines: Baselines | None = None,
        may_be_empty: bool = False,
    ) -> list[DataFrame]:
        """Read, validate and checksum the inputs, raising a single InputError that lists all failures."""
        baselines = baselines or {}
        if unknown := sorted(set(baselines) - set(tables)):
            raise InputError(
                f"{self.job} does not read {', '.join(unknown)}, so it cannot check that baseline"
            )
        futures = [
            self.pool.submit(
                self._open, name, baselines.get(name, Baseline()), may_be_empty
            )
            for name in tables
        ]
        errors = [
            future.exception()
            for future in futures
            if isinstance(future.exception(), InputError)
        ]
        if errors:
            raise InputError("; ".join(map(str, errors))) from errors[0]
        return [future.result() for future in futures]

    def _open(self, table: str, baseline: Baseline, may_be_empty: bool) -> DataFrame:
        raw_df = read_raw_table(self.spark, self.input_dir, table)
        df = conform_to_schema(raw_df, table)
        rules = ROW_VALIDATORS.get(table, dict)()
        stats_col = struct(
            *_baseline_aggregates(df, count_customers=baseline.customers is not None)
        )
        try:
            stats, *violation_counts = df.agg(
                stats_col, *map(count_if, rules.values())
            ).first()
            self.coerced[table] = coerced_values(raw_df, table)
        except READ_FAILURES as exc:
            raise InputError(f"{table} cannot be read") from exc
        actual = self.inputs[table] = Baseline(*stats)
        if actual.rows == 0 and not may_be_empty:
            raise InputError(f"{table} is empty")
        errors = {
            "misses its baseline": baseline.missed_by(actual),
            "has rows that fail": [
                f"{name} ({count})"
                for name, count in zip(rules, violation_counts)
                if count
            ],
        }
        if any(errors.values()):
            raise InputError(
                "; ".join(
                    f"{table} {msg}: {', '.join(details)}"
                    for msg, details in errors.items()
                    if details
                )
            )
        return df

    def publish(
        self,
        file_name: str,
        table: TableOrBuilder,
        *partition_by: str,
        may_be_empty: bool = False,
    ) -> Future[DataFrame]:
        """Write a table and read it back asynchronously. Return a future for the stored table.

        Pass a callable if building the DataFrame itself triggers Spark jobs.
        """
        self._pending.append(
            self.pool.submit(
                self._publish, file_name, table, partition_by, may_be_empty
            )
        )
        return self._pending[-1]

    def _publish(
        self,
        file_name: str,
        table: TableOrBuilder,
        partition_by: tuple[str, ...],
        may_be_empty: bool,
    ) -> DataFrame:
        name = file_name.rpartition(".")[0]
        path = f"tables/{file_name}"
        if name in self.inputs and self._reads_own_tables:
            raise InputError(
                f"{path} would replace the job's own input; choose another output folder"
            )
        stored_df = write_table(
            table() if callable(table) else table, str(self.root / path), *partition_by
        )
        try:
            # Apply the declared schema, as downstream jobs do on read, so that the checksums are comparable.
            stats, error = (
                measure(
                    conform_to_schema(stored_df, name)
                    if name in TABLE_SCHEMAS
                    else stored_df
                ),
                None,
            )
        except READ_FAILURES as exc:
            stats, error = Baseline(), exc
        passed = error is None and (may_be_empty or stats.rows > 0)
        size = (self.root / path).size()
        num_cols = len(stored_df.columns)
        self._outputs[name] = Output(
            path,
            size,
            error is None,
            stats.rows,
            num_cols,
            stats.fingerprint,
            _status(passed),
        )
        if not passed:
            raise AcceptanceError(
                f"{path} is {'empty' if error is None else 'unreadable'}"
            ) from error
        return stored_df

    def outputs(self) -> dict[str, Output]:
        """Wait for all pending writes and return the read-back statistics by table name."""
        for future in self._pending:
            future.result()
        return dict(sorted(self._outputs.items()))

    def check(
        self, check_id: str, condition: str, passed: bool, failure_status: str = "FAIL"
    ) -> None:
        """Record an acceptance check. A 'FAIL' only raises in `finish`, once all checks have been recorded."""
        self.checks.append((check_id, condition, "PASS" if passed else failure_status))

    def finish(self, summary: Mapping[str, object]) -> None:
        """Verify that the inputs are unchanged, write the audit tables, and accept the run or raise."""
        outputs = self.outputs()
        current_stats = self.pool.map(
            lambda table: measure(read_table(self.spark, self.input_dir, table)),
            self.inputs,
        )
        checksums = [
            (
                table,
                list(TABLE_SCHEMAS[table]),
                *astuple(before),
                after.fingerprint,
                before.fingerprint == after.fingerprint,
            )
            for (table, before), after in zip(self.inputs.items(), current_stats)
        ]
        self.check(
            "INPUT_INTEGRITY",
            "No input changed during the run",
            all(row[-1] for row in checksums),
        )
        self.check(
            "OUTPUT_READBACK",
            "Every output reads back",
            all(out.status == "PASS" for out in outputs.values()),
        )
        audit_tables = {
            "input_verification": (
                [(*row, json.dumps(self.coerced[row[0]])) for row in checksums],
                "table_name string, columns array<string>, row_count bigint, customers bigint,"
                " checksum_before string, checksum_after string, unchanged boolean, coerced_values string",
            ),
            "output_verification": (map(astuple, outputs.values()), OUTPUT_SCHEMA),
            "acceptance_matrix": (self.checks, CHECK_SCHEMA),
        }
        audit_dfs = (
            create_local_dataframe(self.spark, *content).coalesce(1)
            for content in audit_tables.values()
        )
        list(
            self.pool.map(
                write_table,
                audit_dfs,
                (str(self.logs / f"{name}.csv") for name in audit_tables),
            )
        )
        if self._failed():
            raise AcceptanceError(
                f"{self.job} failed the checks {', '.join(self._failed())}"
            )
        output_baselines = {
            name: Baseline(out.row_count, None, out.fingerprint)
            for name, out in outputs.items()
        }
        run_summary = {
            "status": "PASS",
            **summary,
            "outputs_verified": len(outputs),
            "failed_checks": None,
        }
        self._record(run_summary, Acceptance(self.inputs, output_baselines))

    def _failed(self) -> list[str]:
        return [check_id for check_id, _, status in self.checks if status == "FAIL"]

    def _record(
        self, summary: Mapping[str, object], acceptance: Acceptance | None = None
    ) -> None:
        (self.logs / "acceptance_summary.txt").write_text(
            format_key_values({"job": self.job, **summary})
        )
        (self.logs / "acceptance.json").write_text(
            json.dumps(acceptance and asdict(acceptance), indent=2)
        )
