"""Test the business rules for maintaining the port table and the access points per work."""

from datetime import date

from fiberbooks.network import capacity, inventory
from fiberbooks.sources.tables import (
    ACCOUNT_LOG,
    ACCOUNTS,
    DEVICE_PORTS,
    DEVICES,
    PORTS,
    REGISTRATIONS,
    TASK_EXPORTS,
)
from fiberbooks.works.descriptions import extract_finished_versions
from tests.builders import to_multiset, make_df

OLD, NEW = date(2020, 1, 1), date(2021, 3, 4)


def occupied(*device_ids: int):
    return make_df(
        DEVICE_PORTS,
        *(
            (port_id, device_id, "Ocupado")
            for port_id, device_id in enumerate(device_ids)
        )
    )


def test_access_point_without_ports_has_zero_occupancy():
    port_inventory = inventory.build_port_inventory(
        make_df(DEVICES, (1, "A", 3, 8)),
        occupied(),
        make_df("nap string", ("A",), ("A",)),
    )
    assert to_multiset(port_inventory) == to_multiset([("A", 8, 0, None, None, None)])


def test_shared_label_has_one_occupancy_group_per_capacity():
    sources = make_df(
        DEVICES, (1, "A", 3, 8), (2, "A", 1, 16), (3, "A", 1, 16), (4, "B", 1, 8)
    ), occupied(1, 2, 3, 4)
    port_inventory = inventory.build_port_inventory(
        *sources, make_df("nap string", ("A",), ("B",))
    )
    assert to_multiset(port_inventory, "id", "bocas", "ocupacion") == to_multiset(
        [(0, 8, 1), (0, 8, 2)]
    )
    assert to_multiset(
        inventory.compute_nap_totals(*sources), "nap", "ocupacion", "bocas"
    ) == to_multiset([("A", 2, 8)])


def test_customer_lists_sort_lexicographically_and_keep_duplicates():
    codes = ["9", "10", "9", "x", "09"]
    ports = make_df(
        PORTS, *({"nap": "A", "precinto": "", "codigo_cliente": code} for code in codes)
    )
    assert to_multiset(capacity.build_customer_lists(ports)) == to_multiset(
        [("main", "A", 4, "09, 10, 9, 9")]
    )
