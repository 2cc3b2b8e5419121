"""Test that the models beat their baselines on held-out data and are free of data leakage."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, to_date, when

from fiberbooks.models import budget, churn, forecast, segments
from fiberbooks.plans import modelling
from fiberbooks.plans.jobs import Locations, Workspace
from fiberbooks.sources.store import read_table, read_tables
from fiberbooks.sources.tables import ACCOUNTS, CONTRACTS, LEDGER, TICKETS
from fiberbooks.statements import load_sql
from tests.awkward import EdgeCaseTables
from tests.builders import RUN_DATE, to_multiset, make_df, to_dict
from tests.compare import assert_matches_sql

CUTOFF = date(2023, 7, 28)
DECEMBER = date(2023, 12, 1)
WORKS_SCHEMA = "card_id string, tipo_obra string, naps string, valor_presupuesto string"


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return EdgeCaseTables(seed=3).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run(spark, tmp_path):
    def run_model(data_dir: str, sql_name: str, model, *args):
        """Run a model job, check all but the prediction column against SQL, and return the predictions and report."""
        workspace = Workspace(spark, Locations(data_dir, str(tmp_path)))
        result = workspace.run(model(workspace, *args))
        predictions = result.read(model.predictions)
        assert_matches_sql(
            predictions.select(predictions.columns[:-1]), load_sql(sql_name), data_dir
        )
        return predictions.toPandas(), result.read(model.report).toPandas()

    return run_model


def test_churn_risk_meets_auc_threshold_on_holdout_period(run, sample):
    scores, report = run(sample, "churned_accounts", modelling.ChurnRisk, RUN_DATE)
    churned_risk = scores.risk[scores.churned].to_numpy()
    retained_risk = scores.risk[~scores.churned].to_numpy()
    auc = (np.sign(churned_risk[:, None] - retained_risk).mean() + 1) / 2
    assert auc > 0.75
    assert report.roc_area.item() == pytest.approx(auc)


def test_churn_features_ignore_data_after_cutoff(spark, small_data):
    accounts, contracts, ledger, tickets = read_tables(
        spark, small_data, ACCOUNTS, CONTRACTS, LEDGER, TICKETS
    )
    ledger_at_cutoff = ledger.where(
        (col("entry_date") <= CUTOFF) & (to_date("recorded_at") <= CUTOFF)
    )
    tickets_at_cutoff = tickets.where(
        greatest("fecha_apertura", "fecha_cierre").cast("date") <= CUTOFF
    )
    examples_at_cutoff = churn.examples(
        accounts.drop("total_payed", "total_credit"),
        contracts,
        ledger_at_cutoff,
        tickets_at_cutoff,
        CUTOFF,
    )
    assert to_multiset(examples_at_cutoff) == to_multiset(
        churn.examples(accounts, contracts, ledger, tickets, CUTOFF)
    )


def test_churn_risk_handles_no_positive_labels():
    sources = make_df(ACCOUNTS, (1, "main")), make_df(
        CONTRACTS, (1, "main", 1, date(2020, 1, 1))
    )
    (row,) = churn.churn_risk(
        *sources, make_df(LEDGER), make_df(TICKETS), CUTOFF
    ).collect()
    assert not row.churned and 0 < row.risk < 0.5


def test_budget_predictions_beat_median_baseline(run, sample):
    works, report = run(sample, "work_sizes", modelling.WorkBudgets)
    budgets = works.budget_usd.astype(float)
    error, baseline_error = (
        (prediction / budgets - 1).abs().median()
        for prediction in (works.predicted_usd, budgets.median())
    )
    assert error < 0.5 * baseline_error
    assert report.median_error.item() == pytest.approx(error, abs=0.01)


def test_budget_prediction_does_not_leak_own_target():
    other_works = [
        (
            str(n),
            ("rural", None)[n % 2],
            "A,B,C"[: 1 + 2 * (n % 3)],
            f"{500 + 90 * n}.00",
        )
        for n in range(12)
    ]
    before, after = (
        to_dict(
            budget.predict_budgets(
                make_df(WORKS_SCHEMA, ("own", "rural", "A", own_budget), *other_works)
            ),
            "card_id",
            "predicted_usd",
        )
        for own_budget in (None, "9000000.00")
    )
    assert after["own"] == before["own"]
    assert after["0"] > before["0"]


def test_budget_prediction_is_global_estimate_for_unseen_type_and_null_for_only_labeled_row():
    works = make_df(
        WORKS_SCHEMA, ("1", "rural", "A", "800.00"), ("2", "tower", None, "0.00")
    )
    assert to_dict(budget.predict_budgets(works), "card_id", "predicted_usd") == {
        "1": None,
        "2": pytest.approx(800),
    }


def test_segments_explain_most_variance(run, sample):
    accounts, profile = run(
        sample, "payment_behaviour", modelling.PaymentSegments, RUN_DATE
    )
    features = accounts[["paid_share", "regularity"]]
    inertia = (
        ((features - features.groupby(accounts.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia < 0.1 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert accounts.groupby(["paid_share", "regularity"]).segment.nunique().max() == 1
    assert list(profile.sort_values("paid_share").segment) == [0, 1, 2, 3]
    assert profile.accounts.sum() == len(accounts)


def test_low_variance_features_still_produce_four_segments():
    day, billed = date(2023, 5, 1), Decimal(10_000)
    bills = [(n, "main", "bill", n, None, day, billed) for n in range(400)]
    payments = [
        (n, "main", "payment", n, None, day, billed - Decimal("0.20") * n)
        for n in range(400)
    ]
    accounts = segments.segment_accounts(
        make_df(LEDGER, *bills, *payments), 2023
    ).toPandas()
    shares = accounts.paid_share
    assert set(accounts.segment) == {0, 1, 2, 3}
    assert (
        shares - shares.groupby(accounts.segment).transform("mean")
    ).var() < 0.15 * shares.var()


def test_forecast_learns_arbitrary_payment_to_bill_ratio():
    days = [date(2023, month, 1) for month in range(4, 12)]
    amounts = {"bill": Decimal(10_000), "payment": Decimal("71234.56")}
    rows = [
        (n, "main", kind, 1, None, day, amounts[kind], datetime(2023, 1, 1))
        for n, day in enumerate(days)
        for kind in amounts
    ]
    assert forecast.forecast_collections(
        make_df(LEDGER, *rows), DECEMBER
    ).first().predicted_paid == pytest.approx(71234.56)


def test_forecast_beats_previous_month_baseline(run, sample):
    accounts, report = run(
        sample, "collected_amounts", modelling.CollectionsForecast, RUN_DATE
    )
    actual = accounts.actual_paid.astype(float)
    error = (accounts.predicted_paid - actual).abs().mean()
    assert error < 0.8 * (accounts.previous_paid.astype(float) - actual).abs().mean()
    assert report.mean_error.item() == pytest.approx(error)


def test_forecast_uses_only_rows_dated_and_recorded_before_cutoff(spark, small_data):
    ledger = read_table(spark, small_data, LEDGER)
    is_before_cutoff = (col("entry_date") < DECEMBER) & (
        to_date("recorded_at") < DECEMBER
    )
    altered_ledger = ledger.withColumn(
        "amount", when(is_before_cutoff, col("amount")).otherwise(Decimal(1))
    )
    before, after = (
        forecast.forecast_collections(df, DECEMBER).drop("actual_paid")
        for df in (ledger, altered_ledger)
    )
    assert to_multiset(before) == to_multiset(after)


@pytest.mark.parametrize(
    ("facts", "model", "lowest", "highest"),
    [
        ("churned_accounts", (modelling.ChurnRisk, RUN_DATE), 0, 1),
        ("work_sizes", (modelling.WorkBudgets,), 0.01, 1e4),
        ("payment_behaviour", (modelling.PaymentSegments, RUN_DATE), 0, 3),
        ("collected_amounts", (modelling.CollectionsForecast, RUN_DATE), 0, 1e6),
    ],
)
def test_edge_case_predictions_stay_within_bounds(
    run, awkward, facts, model, lowest, highest
):
    predictions, _ = run(awkward, facts, *model)
    assert len(predictions) and predictions.iloc[:, -1].between(lowest, highest).all()
