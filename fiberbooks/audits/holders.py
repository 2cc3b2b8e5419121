"""Reconcile port holders between the inventory and the wholesale register."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, isnotnull, lit, struct, when

from fiberbooks import rules
from fiberbooks.functions.ports import port_in_use
from fiberbooks.functions.text import equals_ignoring_case, is_digits
from fiberbooks.network.inventory import DEVICE_KEY
from fiberbooks.operators.joins import lookup_join


def find_holder_mismatches(
    device_ports: DataFrame,
    devices: DataFrame,
    registrations: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return ports whose holder differs between the two systems on `as_of_date`, each with a `finding`.

    A lease is an installed reservation that has started and whose latest cancellation, if any, is after that date.
    Leased ports are flagged as `unknown_port`, `not_in_use` (and so missing from occupancy) or `also_retail`;
    `empresa` is the operator of the latest lease. An in-use port with neither a customer code nor a lease is flagged
    as `no_current_lease` if it was ever reserved, and as `no_holder` otherwise.
    """
    is_lease = (
        equals_ignoring_case("estado", rules.INSTALLED_STATE)
        & (col("fecha_desde") <= as_of_date)
        & coalesce(array_max("fechas_baja") > as_of_date, lit(True))
    )
    reservations = (
        registrations.filter(isnotnull("external_connector_id"))
        .groupBy(col("external_connector_id").alias("port_id"))
        .agg(
            F.max(when(is_lease, struct("fecha_desde", "empresa"))).alias("lease"),
            lit(True).alias("reserved"),
        )
    )
    ports = device_ports.select(
        col("id").alias("port_id"),
        *DEVICE_KEY,
        port_in_use().eqNullSafe(True).alias("in_use"),
        is_digits("codigo_cliente").eqNullSafe(True).alias("retail"),
    )
    in_use = col("in_use")
    is_retail = col("retail")
    leased_finding = (
        when(in_use.isNull(), "unknown_port")
        .when(~in_use, "not_in_use")
        .when(is_retail, "also_retail")
    )
    unleased_finding = when(
        in_use & ~is_retail,
        when(col("reserved"), "no_current_lease").otherwise("no_holder"),
    )
    finding = when(isnotnull("lease"), leased_finding).otherwise(unleased_finding)
    mismatches = (
        ports.join(reservations, "port_id", "full")
        .withColumn("finding", finding)
        .filter(isnotnull("finding"))
    )
    labels = devices.select("id", "etiqueta").toDF(*DEVICE_KEY, "nap")
    labelled_mismatches = lookup_join(
        mismatches, labels, DEVICE_KEY, "left", skewed_like=mismatches
    )
    return labelled_mismatches.select("port_id", "nap", "finding", "lease.empresa")
