"""Tests for finished work filtering, cards, descriptions, relations and proximity."""

from datetime import date
from decimal import Decimal

import pytest

from fiberbooks import rules
from fiberbooks.sources.tables import CARDS, DESCRIPTIONS, TASK_EXPORTS
from fiberbooks.works import descriptions, proximity, records, relations
from tests.builders import RUN_DATE, to_multiset, make_df, to_dict, make_property, task

NOVEMBER = date(2023, 11, 28)
DECEMBER = date(2023, 12, 28)


def versions(*tasks):
    return descriptions.extract_finished_versions(make_df(TASK_EXPORTS, *tasks))


def test_filter_keeps_only_valid_root_tasks_in_finished_stage():
    # Deliberately truncate the payload after all the fields that would qualify it as finished.
    truncated_task = {**task(7), "payload": task(7)["payload"][:-1]}
    exports_df = make_df(
        TASK_EXPORTS,
        task(1, stage=[9, " obras finalizadas\t"]),
        task(2, stage=False),
        task(3, stage=[9]),
        task(4, stage=[9, "OBRAS  FINALIZADAS"]),
        task(5, parent=[1, "Work"]),
        task(6, parent=None),
        truncated_task,
    )
    assert to_multiset(
        records.filter_finished_records(exports_df), "id"
    ) == to_multiset([1])


def test_property_values_are_compared_as_strings():
    work = task(
        1,
        make_property(rules.BUDGET_LABEL, value_number=Decimal(1500)),
        make_property(rules.BUDGET_LABEL.upper(), value_number=Decimal(900)),
        make_property(rules.PERMIT_LABEL, value_boolean=True),
        make_property(rules.QUOTE_DATE_LABEL, value_date=date(2023, 3, 4)),
        make_property(
            rules.WORK_TYPE_LABEL, value_text="rural", selection_label="Block"
        ),
        make_property(rules.NAP_LIST_LABEL, "Separator", value_text="Z"),
        make_property(rules.COORDINATES_LABEL, None, value_text="1,1"),
        None,
    )
    expected = (
        "1",
        "Work",
        "Block",
        None,
        None,
        "1",
        "2023-03-04",
        "900.00",
        None,
        None,
    )
    assert to_multiset(
        descriptions.get_latest_descriptions(versions(work, work))
    ) == to_multiset([expected])


def test_card_keeps_original_name_and_description_upsert_overwrites_with_nulls():
    versions_df = versions(
        task(1, exported_on=NOVEMBER, name=None, naps="A"),
        task(1, make_property("Other"), exported_on=DECEMBER, name="Renamed"),
        task(1, stage=[2, "Reopened"], naps="B"),
        task(2, name="New name"),
    )
    cards_df = descriptions.insert_new_cards(
        make_df(CARDS, ("2", "2", "Old list", "Old name")), versions_df
    )
    assert to_multiset(cards_df) == to_multiset(
        [("1", "1", "Obras Finalizadas", None), ("2", "2", "Old list", "Old name")]
    )
    existing_df = make_df(
        DESCRIPTIONS, {"card_id": "1", "naps": "A"}, {"card_id": "3", "naps": "C"}
    )
    upserted_df = descriptions.upsert_descriptions(existing_df, versions_df)
    assert to_dict(upserted_df, "card_id", "nombre_obra", "naps") == {
        "1": ("Renamed", None),
        "3": (None, "C"),
    }


def test_work_without_usable_properties_is_new_in_every_export():
    tasks_without_properties = [
        task(1, make_property("Heading", "separator"), exported_on=day)
        for day in (DECEMBER, RUN_DATE)
    ]
    tasks_with_properties = [
        task(2, exported_on=day, naps="A") for day in (DECEMBER, RUN_DATE)
    ]
    new_works_df = descriptions.find_new_works_per_export(
        versions(*tasks_without_properties, *tasks_with_properties)
    )
    assert to_multiset(new_works_df) == to_multiset(
        [(DECEMBER, "1", False), (RUN_DATE, "1", False), (DECEMBER, "2", True)]
    )


def test_subtask_roots_are_resolved_within_latest_export_only():
    parents = {
        1: False,
        2: [1, ""],
        3: [2, ""],
        4: [9, ""],
        5: [6, ""],
        6: [5, ""],
        7: None,
        8: [7, ""],
    }
    exports_df = make_df(
        TASK_EXPORTS,
        task(9, exported_on=DECEMBER),
        *(task(task_id, parent=parent) for task_id, parent in parents.items())
    )
    assert to_dict(
        relations.resolve_root_works(exports_df), "id", "outcome", "root_id", "depth"
    ) == {
        **{task_id: ("rooted", 1, task_id - 1) for task_id in (1, 2, 3)},
        **dict.fromkeys((4, 7, 8), ("broken", None, None)),
        **dict.fromkeys((5, 6), ("cycle", None, None)),
    }


def test_works_are_grouped_by_shared_nap_labels_ignoring_dots():
    naps_by_card = {
        "9": "A.1",
        "10": "A1, B",
        "11": "B,B",
        "12": "b, .",
        "13": ".",
        "14": None,
    }
    groups_df = relations.find_overlap_groups(
        make_df("card_id string, naps string", *naps_by_card.items())
    )
    assert to_dict(groups_df, "card_id", "group_id", "group_size") == {
        **dict.fromkeys(("9", "10", "11"), ("10", 3)),
        **{card_id: (card_id, 1) for card_id in ("12", "13", "14")},
    }


def test_nearby_works_are_found_across_antimeridian_and_pole():
    coordinates = [
        "0, 179.999",
        "0,-179.999",
        "89.999,0",
        "89.999,180",
        "10,10",
        "10,10",
        "10.0046,10",
        "10,370",
        "1e1,10",
    ]
    works_df = make_df(
        "card_id string, geo string",
        *((str(i), lat_lon) for i, lat_lon in enumerate(coordinates))
    )
    distance_by_pair = {
        (a, b): distance
        for a, b, distance in proximity.find_nearby_pairs(works_df).collect()
    }
    assert distance_by_pair == pytest.approx(
        {("0", "1"): 222.39, ("2", "3"): 222.39, ("4", "5"): 0}, abs=0.01
    )
