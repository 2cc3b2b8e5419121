"""Schema definitions for every table that is read or written.

Column names match the source systems so that existing reports keep working. See the README for a glossary.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fiberbooks.functions.billing import MONEY, RATE

# IDs and codes are not unique across tenants, so both keys include the tenant. Several accounts may share a code.
# The tenant comes second because Spark sorts fastest when the leading key has high cardinality.
ACCOUNT_KEY = ["customer_id", "tenant"]
CUSTOMER_KEY = ["code", "tenant"]
# The key of a customer's history rows for one run, and the only columns that later runs update in those rows.
CUSTOMER_RUN_KEY = ["codigo_cliente", "fecha", "tenant"]
TECH_CHANGE_COLUMNS = ["cambio_tecnologia", "fecha_cambio_tec"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and partition columns."""

    name: str
    types: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as Spark DDL."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"cast({column} as {dtype}) as {column}"
                for column, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        return self.conform(
            spark.range(0).withColumns(dict.fromkeys(self.types, lit(None)))
        ).limit(0)


def define_table(
    name: str, /, partition_by: tuple[str, ...] = (), **column_types: str
) -> Table:
    """Define a table, with each column's type passed as a keyword argument."""
    return Table(name, column_types, partition_by)


def move_tenant_first(df: DataFrame) -> DataFrame:
    """Make `tenant` the first column, to match the column order of reports."""
    return df.select("tenant", *(column for column in df.columns if column != "tenant"))


# Source tables, extracted from the operational systems.

TASK_EXPORTS = define_table(
    "task_exports",
    id="bigint",
    exported_on="date",
    task_name="string",
    payload="string",
    properties=(
        "array<struct<prop_label: string, prop_type: string, value_text: string, selection_label: string,"
        f" value_boolean: boolean, value_date: date, value_number: {MONEY}>>"
    ),
)
DEVICES = define_table(
    "dispositivos", id="bigint", etiqueta="string", tipo_id="int", cant_bocas="int"
)
DEVICE_PORTS = define_table(
    "dispositivos_bocas",
    id="bigint",
    dispositivo_id="bigint",
    estado="string",
    precinto="string",
    codigo_cliente="string",
)
REGISTRATIONS = define_table(
    "registros",
    id="bigint",
    item_id="bigint",
    empresa="string",
    estado="string",
    external_connector_id="bigint",
    fecha_desde="date",
    fechas_baja="array<date>",
)
ACCOUNTS = define_table(
    "billing_customer",
    customer_id="bigint",
    tenant="string",
    code="bigint",
    total_payed=MONEY,
    total_credit=MONEY,
    categories="array<struct<customer_category_id: int, category_name: string, date_updated: timestamp_ntz>>",
)
CONTRACTS = define_table(
    "billing_contract",
    contract_id="bigint",
    tenant="string",
    customer_id="bigint",
    from_date="date",
    to_date="date",
    status="string",
    detail_to_dates="array<date>",
)
LEDGER = define_table(
    "billing_ledger",
    entry_id="bigint",
    tenant="string",
    kind="string",
    customer_id="bigint",
    bill_type_id="int",
    entry_date="date",
    amount=MONEY,
    recorded_at="timestamp_ntz",
)
ACCOUNT_LOG = define_table(
    "customer_log",
    customer_id="bigint",
    tenant="string",
    logged_at="timestamp_ntz",
    log_action="string",
    new_value="string",
)
TICKETS = define_table(
    "helpdesk_ticket",
    codigo_cliente="bigint",
    tenant="string",
    categoria_id="int",
    estado="string",
    fecha_apertura="timestamp_ntz",
    fecha_cierre="timestamp_ntz",
)
RATE_RESPONSES = define_table(
    "fx_records",
    requested_for="date",
    fetched_at="timestamp_ntz",
    http_status="int",
    payload="string",
)

SOURCE_TABLES = (
    TASK_EXPORTS,
    DEVICES,
    DEVICE_PORTS,
    REGISTRATIONS,
    ACCOUNTS,
    CONTRACTS,
    LEDGER,
    ACCOUNT_LOG,
    TICKETS,
    RATE_RESPONSES,
)

# The six tables that the monthly close maintains. Each run reads them as its previous state.

CARDS = define_table(
    "cards", list_id="string", card_id="string", list_name="string", card_name="string"
)
DESCRIPTIONS = define_table(
    "card_description",
    card_id="string",
    nombre_obra="string",
    tipo_obra="string",
    geo="string",
    cantidad="string",
    posteo="string",
    fecha_presupuesto="string",
    valor_presupuesto="string",
    naps="string",
    solicitado_por="string",
)
PORTS = define_table(
    "stored_ports",
    id="string",
    nap="string",
    bocas="int",
    ocupacion="bigint",
    precinto="string",
    codigo_cliente="string",
    empresa="string",
    fecha_alta="date",
    fecha_baja="date",
    card_id="string",
)
WORK_NAPS = define_table(
    "work_naps", card_id="string", nap="string", ocupacion="bigint", bocas="int"
)
HISTORY = define_table(
    "stored_history",
    partition_by=("fecha", "tenant"),
    fecha="date",
    tenant="string",
    codigo_cliente="string",
    inicio_contrato="date",
    monto_abonado=MONEY,
    monto_facturado=MONEY,
    cont_estado="string",
    fin_contrato="date",
    cus_categoria="string",
    cambio_tecnologia="boolean",
    fecha_cambio_tec="timestamp_ntz",
)
RATES = define_table("dollar_rates", fecha="date", compra=RATE, venta=RATE)

STATE_TABLES = (CARDS, DESCRIPTIONS, PORTS, WORK_NAPS, HISTORY, RATES)
