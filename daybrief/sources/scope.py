"""The date and load time ranges a job needs, so that readers can skip the rest of the logs."""

from dataclasses import dataclass
from datetime import date, datetime

from daybrief.functions.dates import days_before, report_day


@dataclass(frozen=True)
class Scope:
    """An event date range ``[first, last]`` and a load time range ``[since, before)``.

    None means unbounded. A scope is a pruning hint from the job, not a filter: readers return
    every row in scope and may return others too.
    """

    first: date | None = None
    last: date | None = None
    since: datetime | None = None
    before: datetime | None = None

    @classmethod
    def of_run(
        cls, run_date: date, days: int, loaded_before: datetime | None = None
    ) -> "Scope":
        """Return a scope covering the ``days`` full days before ``run_date``."""
        return cls(
            days_before(run_date, days), report_day(run_date), before=loaded_before
        )

    @property
    def dates(self) -> tuple[date, date]:
        """The inclusive date bounds, using ``date.min`` or ``date.max`` where unbounded."""
        return self.first or date.min, self.last or date.max
