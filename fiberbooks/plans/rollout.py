"""Monthly rollout job: updates finished works, their ports, and the occupancy of their access points (NAPs)."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from fiberbooks.network import activation, inventory, ports, wholesale, work_naps
from fiberbooks.operators.merge import update_by_key
from fiberbooks.operators.preview import (
    PendingRows,
    get_changed_rows,
    build_count_table,
)
from fiberbooks.plans.jobs import Job, JobResult, Locations, DryRunDraft, Workspace
from fiberbooks.rules import TENANTS
from fiberbooks.sources.scratch import materialize, materialize_all
from fiberbooks.sources.store import PendingRelease
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    CARDS,
    DESCRIPTIONS,
    DEVICE_PORTS,
    DEVICES,
    PORTS,
    REGISTRATIONS,
    TASK_EXPORTS,
    WORK_NAPS,
)
from fiberbooks.works import descriptions, records

_BY_ID = ["id"]
_BY_CODE = ["codigo_cliente"]
_BY_NAP = ["nap"]


def run_rollout(
    spark: SparkSession,
    locations: Locations,
    run_date: date | None = None,
    dry_run: bool = False,
) -> JobResult:
    """Publish the card, description, port and work NAP tables.

    The run date only identifies the run. A rerun that would read its own output as the previous state is skipped
    if that run date has already completed, since applying the updates twice could change activation dates.
    """
    workspace = Workspace(spark, locations, dry_run)
    if (
        run_date
        and not workspace.starts_elsewhere()
        and (prior_run := workspace.done(Rollout.name, run_date))
    ):
        return workspace.skip(prior_run)
    return workspace.run(Rollout(workspace, run_date))


class Rollout(Job):
    """Registers finished works, then updates the port table in six steps.

    The steps are: inventory, reservations, each tenant's activation dates, works, and occupancy. Consecutive
    steps share a join key (id, customer code, NAP label), so the port table needs three joins rather than six.
    """

    name = "rollout"

    def __init__(self, workspace: Workspace, run_date: date | None = None):
        self.run_date = run_date
        self._exports, self._registrations, accounts, account_log, *self._network = (
            workspace.sources(
                TASK_EXPORTS,
                REGISTRATIONS,
                ACCOUNTS,
                ACCOUNT_LOG,
                DEVICES,
                DEVICE_PORTS,
            )
        )
        self._stored = {
            table: workspace.state(table)
            for table in (CARDS, DESCRIPTIONS, PORTS, WORK_NAPS)
        }

        self._versions, self._totals, activation_dates = materialize_all(
            descriptions.extract_finished_versions(self._exports),
            inventory.compute_nap_totals(*self._network),
            activation.account_activations(accounts, account_log),
        )
        self._descriptions = descriptions.upsert_descriptions(
            self._stored[DESCRIPTIONS], self._versions
        )
        self._occupancy = ports.listed_totals(self._totals, self._descriptions)
        self._current = ports.port_rows(*self._network, self._occupancy)
        self._synced = ports.sync_ports(self._stored[PORTS], self._current)
        # Materialized because the remaining steps both derive their updates from this table and apply them to it.
        self._reserved = materialize(
            wholesale.apply_reservations(self._synced, self._registrations)
        )
        self._decisions = activation.activation_decisions(
            self._reserved, activation_dates
        )
        self._links = ports.card_changes(self._reserved, self._descriptions)
        self._registered = work_naps.register_work_naps(
            self._stored[WORK_NAPS], self._versions
        )

    def write(self, draft: PendingRelease | DryRunDraft) -> None:
        """Write the four output tables."""
        activated = update_by_key(
            self._reserved, _BY_CODE, activation.activation_changes(self._decisions)
        )
        draft.replace_all(
            {
                CARDS: descriptions.insert_new_cards(
                    self._stored[CARDS], self._versions
                ),
                DESCRIPTIONS: self._descriptions,
                PORTS: update_by_key(
                    activated,
                    _BY_NAP,
                    self._links,
                    self._occupancy,
                    skewed_like=self._reserved,
                ),
                WORK_NAPS: work_naps.refresh_work_occupancy(
                    self._registered, self._totals
                ),
            }
        )

    def tallies(self) -> dict[str, DataFrame]:
        """Return the DataFrames to count: all tasks, finished tasks, and finished tasks with no stored description."""
        return {
            "tasks": records.task_ids(self._exports),
            "finished_tasks": descriptions.get_distinct_card_ids(self._versions),
            "new_tasks": descriptions.find_new_works(
                self._versions, self._stored[DESCRIPTIONS]
            ),
        }

    def pending(self) -> dict[str, PendingRows]:
        """Return the pending rows for the work tables and for each port update step."""
        new_cards = descriptions.build_cards(self._versions).join(
            self._stored[CARDS], "card_id", "left_anti"
        )
        new_naps = work_naps.claimed_naps(self._versions).join(
            self._stored[WORK_NAPS], "nap", "left_anti"
        )
        return {
            "new_cards": PendingRows(new_cards, ["card_id"]),
            "descriptions": PendingRows(
                descriptions.get_latest_descriptions(self._versions), ["card_id"]
            ),
            **self._port_steps,
            "new_work_naps": PendingRows(new_naps, _BY_NAP),
            "work_occupancy": PendingRows(
                work_naps.occupancy_updates(self._registered, *self._network), _BY_NAP
            ),
        }

    def preview(self) -> DataFrame:
        """Count the rows submitted, ports inserted and existing ports changed by each port update step."""
        stored = self._stored[PORTS]
        reserved = self._reserved
        main, bwa = (
            self._port_steps[f"activation_{tenant}"].rows for tenant in TENANTS
        )
        changed_rows = {
            "ports": get_changed_rows(
                stored, self._current.select("id", *ports.REFRESHED_COLUMNS), _BY_ID
            ),
            "reservations": get_changed_rows(
                self._synced, wholesale.reservation_changes(self._registrations), _BY_ID
            ),
            "activation_main": get_changed_rows(reserved, main, _BY_CODE),
            "activation_bwa": get_changed_rows(
                update_by_key(reserved, _BY_CODE, main), bwa, _BY_CODE
            ),
            "cards": get_changed_rows(reserved, self._links, _BY_NAP),
            "occupancy": get_changed_rows(reserved, self._occupancy, _BY_NAP),
        }
        step_dfs = {
            (step_no, step): {
                "rows_submitted": submitted.rows,
                "rows_changed": changed_rows[step],
            }
            for step_no, (step, submitted) in enumerate(
                self._port_steps.items(), start=1
            )
        }
        step_dfs[1, "ports"]["rows_inserted"] = self._current.join(
            stored, _BY_ID, "left_anti"
        )
        labels = ["step_no", "step"]
        return build_count_table(step_dfs, labels).select(
            *labels, "rows_submitted", "rows_inserted", "rows_changed"
        )

    @cached_property
    def _port_steps(self) -> dict[str, PendingRows]:
        port_inventory = inventory.build_port_inventory(*self._network, self._occupancy)
        reservations = wholesale.installed_reservations(
            self._registrations, self._reserved
        )
        decisions = materialize(self._decisions)
        activation_updates = {
            tenant: activation.activation_changes(decisions, [tenant])
            for tenant in TENANTS
        }
        return {
            "ports": PendingRows(port_inventory.filter(isnotnull("id")), _BY_ID),
            "reservations": PendingRows(reservations, ["external_connector_id"]),
            **{
                f"activation_{tenant}": PendingRows(df, _BY_CODE)
                for tenant, df in activation_updates.items()
            },
            "cards": PendingRows(
                ports.nap_card_links(self._reserved, self._descriptions), _BY_NAP
            ),
            "occupancy": PendingRows(
                port_inventory.select("nap", "ocupacion", "bocas"), _BY_NAP
            ),
        }
