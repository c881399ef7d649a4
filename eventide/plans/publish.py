"""Publishing a table only after its blocking audits pass.

New rows are first written as a version of the table that is not current yet; the
audits run on it in one aggregation; only when every audit returns nothing does it
become the published version. On a failure the published table is left
exactly as it was and the job reports each audit's violation count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.audits import Audit, summarize
from eventide.sinks import files, versions

REPORT_SCHEMA = "audit STRING, violations BIGINT, passed BOOLEAN, published BOOLEAN"


class AuditFailed(RuntimeError):
    """A blocking audit returned rows, so nothing was published; ``result`` holds the staged rows and the report."""

    def __init__(self, message: str, result: PublishResult):
        super().__init__(message)
        self.result = result


@dataclass
class PublishResult:
    """Outcome of an audited publish: the staged rows, the audit report and whether it was published."""

    staged: DataFrame
    report: DataFrame
    counts: dict[str, int]
    published: bool

    def require_published(self) -> PublishResult:
        """This result, or ``AuditFailed`` when a blocking audit did not pass."""
        if not self.published:
            failed = {k: v for k, v in self.counts.items() if v}
            raise AuditFailed(f"blocking audits failed, nothing published: {failed}", self)
        return self


def publish_if_clean(spark: SparkSession, rows: DataFrame, published_path: str, audits: list[Audit],
                     schema: str | None = None) -> PublishResult:
    """Stage ``rows``, audit the staged copy and publish it only if every audit passes."""
    staged_path = versions.stage(rows, published_path)
    staged = files.read_table(spark, staged_path, schema)
    counts = {r["audit"]: r["violations"] for r in summarize(staged, audits).collect()}
    ok = all(v == 0 for v in counts.values())
    if ok:
        versions.switch(spark, published_path, staged_path)
    report = spark.createDataFrame(
        [(a.name, counts[a.name], counts[a.name] == 0, ok) for a in audits], REPORT_SCHEMA
    )
    return PublishResult(staged=staged, report=report, counts=counts, published=ok)
