"""Exceptions that abort a load. After any of them, readers still see the previous tables."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


class LoadError(RuntimeError):
    """A load failed without publishing any changes."""


class MalformedSourceError(LoadError):
    """A source contains a value that cannot be parsed."""


class CommitConflictError(LoadError):
    """A concurrent writer modified a table while a change to it was being staged."""


class ReconciliationError(LoadError):
    """The built tables do not reconcile with their sources."""

    def __init__(
        self,
        check: str,
        violations: int,
        examples: list[dict],
        built_rows: dict[str, int],
    ):
        super().__init__(
            f"Check {check} failed with {violations} violations, among them: {examples}"
        )
        self.check = check
        self.violations = violations
        self.examples = examples
        self.built_rows = built_rows
