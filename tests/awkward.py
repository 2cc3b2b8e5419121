"""Generate a complete set of synthetic test tables with deliberately dirty data.

Values are drawn from small pools to produce key collisions, tied dates and boundary values. Nullable columns
contain occasional nulls, and each table is skewed: one account, code, label or device holds a third of its rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from fiberbooks import rules
from fiberbooks.sources import tables
from fiberbooks.sources.tables import Table
from tests.builders import RUN_DATE, add_parquet_file, make_property, task

EXPORT_DATES = [date(2023, 11, 28), date(2023, 12, 28), RUN_DATE]
RUN_DATES = [date(2023, 9, 28), date(2023, 10, 28), *EXPORT_DATES]
EDGE_DATES = [
    date(2020, 12, 28),
    date(2021, 1, 1),
    date(2023, 1, 28),
    date(2023, 8, 2),
    date(2023, 10, 31),
    RUN_DATE,
]
LABELS = [
    "",
    ".",
    "N.1",
    "n1",
    "N1\t",
    "Ñ1",
    "N.3.",
    *(f"N{number}" for number in range(40)),
]
EDGE_CASE_CODES = [
    "",
    "007",
    "07",
    "s/d",
    "12\n",
    "-3",
    "١٢",
    "1" + "0" * 25,
    "0" * 25 + "8",
]
SEALS = ["PR-1", "PR-2", "", "BWA-1", "x-bwa-2"]
STATUSES = ["active", "Active", "low", "LOW-process", "follow-up", "suspended"]
COORDINATES = [
    "-34.6, -58.4",
    "-34.603,-58.4",
    "-34.606,-58.4",
    "0,179.999",
    "0,-179.999",
    "90,0",
    "89.999,120",
]
INVALID_COORDINATES = ["91,0", "1,"]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, data_dir: Path | str, num_files: int = 2) -> str:
        for table, rows in self.rows().items():
            for index in range(num_files):
                add_parquet_file(data_dir, table, rows[index::num_files])
        return str(data_dir)

    def rows(self) -> dict[Table, list]:
        exports = [
            self._task(n, day)
            for n in range(1, 120)
            for day in EXPORT_DATES
            if self._chance(0.9)
        ]
        port_ids = [*map(str, range(-1, 2400, 2)), "07", "012", "M-12", "9" * 25]
        return {
            tables.TASK_EXPORTS: self._with_repeats(exports),
            tables.DEVICES: [
                (n, self._label(), self._any(3, 3, 3, 1), self._any(0, 8, 16))
                for n in range(90)
            ],
            tables.DEVICE_PORTS: [self._device_port(n) for n in range(2100)],
            tables.REGISTRATIONS: self._with_repeats(
                [self._registration() for _ in range(400)]
            ),
            tables.ACCOUNTS: [
                self._account(n, tenant)
                for n in range(1, 150)
                for tenant in rules.TENANTS
            ],
            tables.CONTRACTS: [self._contract(n) for n in range(450)],
            tables.LEDGER: [self._entry(n) for n in range(6000)],
            tables.ACCOUNT_LOG: self._with_repeats(
                [self._log_row() for _ in range(1500)]
            ),
            tables.TICKETS: self._with_repeats([self._ticket() for _ in range(1500)]),
            tables.RATE_RESPONSES: self._with_repeats(
                [self._response() for _ in range(120)]
            ),
            tables.PORTS: [self._stored_port(port_id) for port_id in port_ids],
            tables.HISTORY: self._with_repeats(
                [self._history_row() for _ in range(2400)]
            ),
        }

    def _task(self, task_id: int, exported_on: date) -> dict:
        properties = [
            self._any(self._property()) for _ in range(self._random.randrange(9))
        ]
        finished = [9, rules.FINISHED_STAGE]
        row = task(
            task_id,
            *properties,
            exported_on=exported_on,
            name=self._any("North", 'Plaza "2"', "Ñandú"),
            parent=self._any(
                False,
                False,
                False,
                [task_id - 1, "up"],
                [task_id + 1, "down"],
                [999, "gone"],
                "false",
            ),
            stage=self._any(
                finished,
                finished,
                finished,
                [9, " obras finalizadas\t"],
                [2, "En curso"],
                [9],
                False,
            ),
        )
        valid_json = row["payload"]
        payload = (
            valid_json
            if self._chance(0.92)
            else self._any(valid_json[:-9], valid_json + "}", "[]", "")
        )
        return {**row, "payload": payload, "properties": self._any(properties)}

    def _property(self) -> dict:
        nap_list = ", ".join(
            self._random.choice([*LABELS, "N77", "M1"])
            for _ in range(self._random.randrange(3))
        )
        label, text = self._random.choice(
            [
                (rules.NAP_LIST_LABEL, nap_list),
                (rules.NAP_LIST_LABEL.upper(), nap_list),
                (
                    rules.COORDINATES_LABEL,
                    self._any(*COORDINATES, *INVALID_COORDINATES),
                ),
                (rules.WORK_TYPE_LABEL, self._any("rural", "urban")),
                *(
                    (label, None)
                    for label in (
                        rules.PERMIT_LABEL,
                        rules.QUOTE_DATE_LABEL,
                        rules.BUDGET_LABEL.upper(),
                    )
                ),
            ]
        )
        return make_property(
            label,
            self._any("char", "char", "char", "Separator"),
            value_text=text,
            selection_label=self._any("Tower", None),
            value_boolean=self._any(True, False),
            value_date=self._date(),
            value_number=self._any(Decimal(0), Decimal("0.5"), Decimal(9), Decimal(15)),
        )

    def _device_port(self, port_id: int) -> tuple:
        state = self._any("Ocupado", "OCUPADO", "reservado", " Ocupado", "Libre")
        return port_id, self._hot(1, 100), state, self._any(*SEALS), self._code_text()

    def _registration(self) -> tuple:
        state = self._any("INSTALADA", "Instalada", "INSTALADA ", "BAJA")
        operator = self._any("Amber", "amber", "Ámbar")
        connector = self._any(-1, *[self._hot(7, 120)] * 20)
        return (
            self._random.randrange(300),
            self._hot(12, 60),
            operator,
            state,
            connector,
            self._date(),
            self._dates(),
        )

    def _account(self, account_id: int, tenant: str) -> tuple:
        categories = [
            self._any(
                (
                    self._any(1, 2, 3),
                    self._any("Home", "Office"),
                    self._any(datetime(2023, 1, 1), self._time()),
                )
            )
            for _ in range(self._random.randrange(4))
        ]
        return (
            account_id,
            tenant,
            self._hot(999, 120),
            self._amount(),
            self._amount(),
            self._any(categories),
        )

    def _contract(self, contract_id: int) -> tuple:
        account = self._tenant(), self._hot(1, 160)
        return (
            contract_id,
            *account,
            self._date(),
            self._any(self._date(), None),
            self._any(*STATUSES),
            self._dates(),
        )

    def _entry(self, index: int) -> tuple:
        day = self._date()
        delay = timedelta(
            days=self._random.choice([0, 0, 0, 30, 31]),
            minutes=self._random.choice([0, 15, 16, 31]),
        )
        recorded_at = datetime.combine(day or RUN_DATE, datetime.min.time()) + delay
        entry_type = (rules.BILL, rules.PAYMENT)[index % 2]
        bill_type = self._any(1, 1, 1, 1, 4, 17)
        return (
            index // 2,
            self._tenant(),
            entry_type,
            self._hot(1, 160),
            bill_type,
            day,
            self._amount(),
            recorded_at,
        )

    def _log_row(self) -> tuple:
        change = self._any("Cambio de Nodo", "nodo", "Plan"), self._any(
            "FTTH 1", "ftth", "Radio"
        )
        return self._hot(1, 160), self._tenant(), self._time(), *change

    def _ticket(self) -> tuple:
        state = self._any(
            rules.RESOLVED_STATE,
            rules.RESOLVED_STATE,
            rules.RESOLVED_STATE.title(),
            "abierto",
        )
        return (
            self._hot(999, 130),
            self._tenant(),
            self._any(137, 12),
            state,
            self._time(),
            self._time(),
        )

    def _response(self) -> tuple:
        day = RUN_DATE - timedelta(days=self._random.choice([0, 1, 1, 31, 40, 62, 100]))
        prices = [8, 100.5, 100.50005, 33.3333, 0, -1, "12", 1e20, True]
        quote_date = self._any(*[str(day)] * 6, "2023-02-30", "2023-11-5", "2023-12-01")
        payload = json.dumps(
            {
                "fecha": quote_date,
                "compra": self._any(*prices),
                "venta": self._any(*prices),
            }
        )
        fetched_at = datetime(2024, 1, 28, self._random.randrange(3))
        return (
            day,
            fetched_at,
            self._any(200, 200, 200, 399, 400),
            self._any(*[payload] * 9, payload[:-1]),
        )

    def _stored_port(self, port_id: str) -> tuple:
        nap = self._label(), self._any(0, 8, 16, 400), self._any(0, 3, 8)
        dates = self._any(self._date(), self._date(), None), self._any(
            self._date(), None
        )
        card_id = self._any(str(self._hot(10, 130) or 9))
        return (
            port_id,
            *nap,
            self._any(*SEALS),
            self._code_text(),
            self._any("Amber", None),
            *dates,
            card_id,
        )

    def _history_row(self) -> tuple:
        key = self._random.choice(RUN_DATES), self._tenant(), self._code_text() or ""
        contract = (
            self._any(*EDGE_DATES[2:4]),
            self._amount(),
            self._amount(),
            self._any(*STATUSES),
            self._date(),
        )
        return (
            *key,
            *contract,
            self._any("Home"),
            self._any(True, False, None),
            self._time(),
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _any(self, *values):
        return None if self._chance(0.06) else self._random.choice(values)

    def _hot(self, hot_key: int, num_keys: int) -> int | None:
        return (
            hot_key
            if self._chance(1 / 3)
            else self._any(self._random.randrange(num_keys))
        )

    def _with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self._random.sample(rows, len(rows) // 10)
        self._random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _tenant(self) -> str:
        return rules.MAIN if self._chance(0.7) else rules.BWA

    def _label(self) -> str | None:
        return "N0" if self._chance(1 / 3) else self._any(*LABELS)

    def _code_text(self) -> str | None:
        return self._any(
            self._random.choice(EDGE_CASE_CODES)
            if self._chance(0.1)
            else str(self._hot(999, 130) or 7)
        )

    def _amount(self) -> Decimal | None:
        return self._any(
            *map(
                Decimal,
                ["100", "100", "100", "33.33", "0.04", "0", "-20", "1000", "1000.01"],
            )
        )

    def _date(self) -> date | None:
        if self._chance(0.3):
            return self._random.choice(EDGE_DATES) + timedelta(
                days=self._random.choice([-1, 0, 0, 1])
            )
        return self._any(RUN_DATE - timedelta(days=self._random.randrange(-10, 200)))

    def _dates(self) -> list | None:
        return self._any([self._date() for _ in range(self._random.randrange(3))])

    def _time(self) -> datetime | None:
        day = self._date()
        return day and datetime(
            day.year, day.month, day.day, microsecond=self._random.choice([0, 0, 1])
        )
