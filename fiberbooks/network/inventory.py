"""Current state of access points and ports in the network inventory.

Labels are not unique. Devices of any type that share a label and a capacity form one occupancy group, so a label
has one group per distinct capacity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull, when

from fiberbooks import rules
from fiberbooks.functions.billing import zero_if_null
from fiberbooks.functions.ports import port_in_use
from fiberbooks.functions.text import digits_or_null
from fiberbooks.operators.joins import lookup_join, restrict_to_keys
from fiberbooks.operators.merge import union_all
from fiberbooks.sources.scratch import materialize

DEVICE_KEY = ["dispositivo_id"]
INVENTORY_COLUMNS = ["nap", "bocas", "ocupacion", "id", "cliente", "precinto"]


def get_labelled_devices(devices: DataFrame) -> DataFrame:
    """Return `dispositivo_id`, `nap`, `bocas` and `is_nap` for each device that has a label."""
    return devices.filter(isnotnull("etiqueta")).select(
        col("id").alias("dispositivo_id"),
        col("etiqueta").alias("nap"),
        col("cant_bocas").alias("bocas"),
        col("tipo_id").eqNullSafe(rules.NAP_DEVICE_TYPE).alias("is_nap"),
    )


def get_access_points(devices: DataFrame) -> DataFrame:
    """Return the labelled devices that are access points."""
    return get_labelled_devices(devices).filter("is_nap").drop("is_nap")


def nap_occupancy(devices: DataFrame, device_ports: DataFrame) -> DataFrame:
    """Count ports with a non-null state (`ports`) and ports in use (`ocupacion`) per occupancy group."""
    groups = (
        get_labelled_devices(devices)
        .join(_aggregate_device_usage(device_ports), DEVICE_KEY)
        .groupBy("nap", "bocas")
    )
    return groups.agg(
        F.sum("ports").alias("ports"), F.sum("ocupacion").alias("ocupacion")
    )


def compute_nap_totals(devices: DataFrame, device_ports: DataFrame) -> DataFrame:
    """Return the maximum group occupancy (`ocupacion`) and maximum capacity (`bocas`) per access point label."""
    groups = (
        get_labelled_devices(devices)
        .join(_aggregate_device_usage(device_ports), DEVICE_KEY, "left")
        .groupBy("nap", "bocas")
        .agg(
            zero_if_null(F.sum("ocupacion")).alias("ocupacion"),
            bool_or("is_nap").alias("is_nap"),
        )
    )
    totals = groups.groupBy("nap").agg(
        F.max("ocupacion").alias("ocupacion"),
        F.max(when(col("is_nap"), col("bocas"))).alias("bocas"),
        bool_or("is_nap").alias("is_nap"),
    )
    return totals.filter("is_nap").drop("is_nap")


def get_nap_ports(naps: DataFrame, device_ports: DataFrame) -> DataFrame:
    """Return the ports of `naps`, which must include `ocupacion`. Customer codes that are not all digits become null."""
    ports = device_ports.select(
        *DEVICE_KEY, "id", digits_or_null("codigo_cliente").alias("cliente"), "precinto"
    )
    return lookup_join(ports, naps, DEVICE_KEY).select(INVENTORY_COLUMNS)


def build_port_inventory(
    devices: DataFrame, device_ports: DataFrame, labels: DataFrame
) -> DataFrame:
    """List each port of the access points whose `nap` is in `labels`, once per occupancy group of that label.

    An access point without ports has one row with a null port, and a label without groups has zero occupancy.
    Devices and ports are each scanned once and filtered to the requested labels before further processing.
    """
    matched_devices = materialize(
        restrict_to_keys(get_labelled_devices(devices), labels, ["nap"])
    )
    ports = materialize(
        lookup_join(
            device_ports, matched_devices.select(*DEVICE_KEY), DEVICE_KEY, "left_semi"
        )
    )
    usage = ports.groupBy(*DEVICE_KEY).agg(
        count("estado").alias("stated"), count_if(port_in_use()).alias("in_use")
    )
    device_usage = matched_devices.join(usage, DEVICE_KEY, "left")
    groups = (
        device_usage.filter(col("stated") > 0)
        .groupBy("nap", "bocas")
        .agg(F.sum("in_use").alias("ocupacion"))
    )
    naps = lookup_join(
        device_usage.filter("is_nap"),
        groups.drop("bocas"),
        ["nap"],
        "left",
        skewed_like=matched_devices,
    )
    naps = materialize(naps.fillna({"ocupacion": 0}))
    return union_all(
        [get_nap_ports(naps, ports), naps.filter(isnull("stated"))]
    ).select(INVENTORY_COLUMNS)


def _aggregate_device_usage(device_ports: DataFrame) -> DataFrame:
    """Pre-aggregate port counts per device so that joins do not shuffle individual port rows."""
    ports_with_state = device_ports.filter(isnotnull("estado"))
    return ports_with_state.groupBy(*DEVICE_KEY).agg(
        count("*").alias("ports"), count_if(port_in_use()).alias("ocupacion")
    )
