"""Run integrity checks on stored tables and write the results to the lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql.functions import col

from starloom.functions.columns import sum_counts
from starloom.model import Dimension, Fact, HistoryDimension
from starloom.operators import checks
from starloom.session import run_concurrently, observe_metrics, write_counting
from starloom.sources.lake import Lake

log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised when a table fails a required integrity check."""


@dataclass(frozen=True)
class Audit:
    """Audit result for one table: row counts (``sizes``) and violations per check (``faults``)."""

    table: str
    sizes: Mapping[str, int]
    faults: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.faults.values())

    def require_passed(self) -> Audit:
        if not self.passed:
            raise IntegrityError(f"{self.table} failed its checks: {dict(self.faults)}")
        return self


def audit_dimension(lake: Lake, spec: Dimension, *, intervals: bool = False) -> Audit:
    """Check for duplicate surrogate keys and, in a Type 2 dimension, one current row per key.

    ``intervals`` also checks that validity intervals are contiguous. Violations are written to
    ``checks/<table>_<check_name>``.
    """
    dimension_df = lake.gold(spec).read()
    key_counts, observation = observe_metrics(
        checks.key_counts(dimension_df, spec), rows=sum_counts("cnt")
    )
    violations = {"repeated_keys": key_counts.where(col("cnt") > 1)}
    if isinstance(spec, HistoryDimension):
        violations["not_one_current"] = checks.find_current_row_violations(
            dimension_df, spec
        )
        if intervals:
            violations["broken_histories"] = checks.find_invalid_histories(
                dimension_df, spec
            )

    def write_violations(check_name: str) -> int:
        table = lake.table("checks", f"{spec.name}_{check_name}")
        return write_counting(table.replace, violations[check_name])["rows"]

    counts = run_concurrently(
        lake.spark,
        *(partial(write_violations, check_name) for check_name in violations),
    )
    return _log_audit(Audit(spec.name, observation.get, dict(zip(violations, counts))))


def audit_facts(lake: Lake, spec: Fact) -> Audit:
    """Check that every stored fact matches each dimension exactly once."""
    table = lake.table("checks", f"{spec.name}_integrity")
    metrics = table.replace(checks.referential_integrity(lake.star(spec))).first()
    row_counts = {name: metrics[name] for name in ("fact_rows", "join_rows")}
    violation_counts = {name: metrics[name] for name in ("orphans", "fanned_out")}
    return _log_audit(Audit(spec.name, row_counts, violation_counts))


def audit_star(lake: Lake, spec: Fact) -> list[Audit]:
    """Check a fact table and all of its dimensions."""
    dimension_audits = [
        partial(audit_dimension, lake, dimension) for dimension in spec.dimensions
    ]
    return run_concurrently(
        lake.spark, *dimension_audits, partial(audit_facts, lake, spec)
    )


def _log_audit(audit: Audit) -> Audit:
    log.log(logging.INFO if audit.passed else logging.WARNING, "%s", audit)
    return audit
