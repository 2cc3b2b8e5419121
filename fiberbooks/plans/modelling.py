"""Batch jobs for the models. Each publishes its predictions together with an evaluation report."""

import logging
from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame

from fiberbooks.functions.billing import MONEY
from fiberbooks.functions.dates import shift_months
from fiberbooks.models import budget, churn, forecast, segments
from fiberbooks.plans.jobs import Job, DryRunDraft, Workspace
from fiberbooks.sources.store import PendingRelease
from fiberbooks.sources.tables import (
    ACCOUNTS,
    CONTRACTS,
    LEDGER,
    TASK_EXPORTS,
    TICKETS,
    Table,
    define_table,
)
from fiberbooks.works.descriptions import build_descriptions

log = logging.getLogger(__name__)

_ACCOUNT_TYPES = {"tenant": "string", "customer_id": "bigint"}


class ModelRun(Job):
    """Writes a model's `predictions`, then computes its `report` from the written table."""

    predictions: Table
    report: Table

    def __init__(self, predictions: DataFrame, run_date: date | None = None):
        self._rows, self.run_date = predictions, run_date

    @staticmethod
    @abstractmethod
    def assess(predictions: DataFrame) -> DataFrame:
        """Evaluate the predictions and return a report small enough to collect."""

    def write(self, release: PendingRelease | DryRunDraft) -> None:
        """Write both tables and log the report."""
        report = release.replace(
            self.report, self.assess(release.replace(self.predictions, self._rows))
        )
        log.info("%s: %s", self.report.name, [row.asDict() for row in report.collect()])


class ChurnRisk(ModelRun):
    """Scores the accounts active six months before the run date, so that the scores can be backtested."""

    name = "churn-risk"
    predictions = define_table(
        "churn_risk", **_ACCOUNT_TYPES, churned="boolean", risk="double"
    )
    report = define_table(
        "churn_risk_quality", accounts="bigint", churned="bigint", roc_area="double"
    )
    assess = staticmethod(churn.quality)

    def __init__(self, workspace: Workspace, run_date: date):
        sources = workspace.sources(ACCOUNTS, CONTRACTS, LEDGER, TICKETS)
        super().__init__(
            churn.churn_risk(*sources, shift_months(run_date, -churn.HORIZON_MONTHS)),
            run_date,
        )


class WorkBudgets(ModelRun):
    """Predicts every work's budget from the other works."""

    name = "work-budgets"
    predictions = define_table(
        "work_budgets",
        card_id="string",
        tipo_obra="string",
        nap_count="bigint",
        budget_usd=MONEY,
        predicted_usd="double",
    )
    report = define_table(
        "work_budgets_quality",
        works="bigint",
        median_error="double",
        baseline_median_error="double",
    )
    assess = staticmethod(budget.quality)

    def __init__(self, workspace: Workspace):
        super().__init__(
            budget.predict_budgets(build_descriptions(workspace.source(TASK_EXPORTS)))
        )


class PaymentSegments(ModelRun):
    """Segments accounts by their payment behaviour in the calendar year before the run date."""

    name = "payment-segments"
    predictions = define_table(
        "payment_segments",
        **_ACCOUNT_TYPES,
        paid_share="double",
        regularity="double",
        segment="int"
    )
    report = define_table(
        "segment_profile",
        segment="int",
        accounts="bigint",
        paid_share="double",
        regularity="double",
    )
    assess = staticmethod(segments.profile)

    def __init__(self, workspace: Workspace, run_date: date):
        super().__init__(
            segments.segment_accounts(workspace.source(LEDGER), run_date.year - 1),
            run_date,
        )


class CollectionsForecast(ModelRun):
    """Forecasts collections for the calendar month before the run date, so that the forecast can be backtested."""

    name = "collections-forecast"
    predictions = define_table(
        "collections_forecast",
        **_ACCOUNT_TYPES,
        previous_paid=MONEY,
        actual_paid=MONEY,
        predicted_paid="double"
    )
    report = define_table(
        "forecast_quality",
        accounts="bigint",
        mean_error="double",
        baseline_mean_error="double",
    )
    assess = staticmethod(forecast.quality)

    def __init__(self, workspace: Workspace, run_date: date):
        forecast_month = shift_months(run_date.replace(day=1), -1)
        super().__init__(
            forecast.forecast_collections(workspace.source(LEDGER), forecast_month),
            run_date,
        )
