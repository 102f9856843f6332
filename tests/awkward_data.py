"""Generate a small test archive with a high rate of edge cases.

All data is synthetic, and much is deliberately corrupted: null and duplicate ids, extreme
numbers, strings with delimiters and control characters, malformed lines and invalid timestamps.
"""

import math
from datetime import date, datetime, timedelta
from random import Random

from tests.building import numbered

EXTRACT_DATES = [
    date(2020, 12, 31),
    date(2021, 6, 30),
    date(2021, 12, 31),
    date(2022, 7, 3),
    date(2022, 7, 4),
]
EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  ",
    "NULL",
    "null",
    "?",
    " a ",
    "a|b",
    "O'Neil",
    "'",
    "''",
    '"',
    "\\",
    "#",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "é📦",
    "\uffee",
    "\x00",
    "\ufeff",
    "x" * 30_000,
]
EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    -1.5,
    0.00005,
    1.005,
    1e15,
    math.nan,
    math.inf,
    -math.inf,
]
EDGE_CASE_DATES = [
    None,
    date(1970, 1, 1),
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2022, 7, 4),
    date(2022, 7, 5),
    date(2028, 12, 28),
    date(2028, 12, 29),
]
ORDER_TYPES = [
    None,
    "COMPANY-PO",
    "COMPANY-SALES",
    "COMPANY\nSALES",
    "COMPANY📦SALES",
    "company_po",
    "NULL",
]
COUNTRIES = [
    None,
    "Aland",
    "ALAND",
    " Aland",
    "Borea",
    "Borea",
    "Borea",
    "\uffee",
    "📦",
]
USER_AGENTS = [
    "",
    "curl/7",
    "M (a (b) c)",
    "M (open",
    "M ()",
    ") (x) ",
    'M (10" wide)',
    "M (📦)",
    "M (\uffee)",
]
REQUESTS = ["GET /product/7 HTTP/1.1", "GET /cart HTTP/1.1", "POST /checkout HTTP/1.1"]
LOGINS = [
    *(f"user{number}" for number in range(30)),
    "USER1",
    "é📦",
    "\uffee",
    "front desk",
    "-",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.15):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def some_id(self, max_id: int) -> int | None:
        return self.mostly(
            self.random.randint(1, max_id), [None, 999, *EXTREME_IDS], 0.08
        )

    def some_day(self) -> date:
        start = self.pick(
            [
                date(2020, 12, 27),
                date(2021, 6, 26),
                date(2021, 12, 27),
                date(2022, 5, 25),
            ]
        )
        return start + timedelta(self.random.randrange(12))

    def extracts(self, keys: list[dict], make_attributes) -> list[dict]:
        """Generate a row per key and extract date, with random updates, gaps, duplicates, conflicts and null keys."""
        rows = []
        for key in keys:
            values = make_attributes()
            for extract_date in EXTRACT_DATES:
                changed_values = {
                    **values,
                    **dict([self.pick(list(make_attributes().items()))]),
                }
                values = self.mostly(values, [changed_values], 0.4)
                row = {**key, **values, "extract_date": extract_date}
                null_key_row = {**row, self.pick(list(key)): None}
                rows += self.mostly(
                    [row],
                    [
                        [],
                        [],
                        [row, row],
                        [row, {**row, **changed_values}],
                        [null_key_row, null_key_row],
                    ],
                    0.4,
                )
        self.random.shuffle(rows)
        return rows

    def product(self) -> dict:
        product_name, department = self.pick(
            [("kettle", "Catering"), ("rake", "Garden"), ("bolt", "Hardware")]
        )
        return {
            "description": self.mostly(f"plain {product_name}", EDGE_CASE_STRINGS, 0.4),
            "department": self.mostly(department, [None, "", "NULL", "garden"], 0.3),
            "class": self.pick(EDGE_CASE_STRINGS),
        }

    def party(self) -> dict:
        return {
            "login_name": self.mostly(self.pick(LOGINS), [None, ""]),
            "country": self.pick(COUNTRIES),
            "location": self.pick(EDGE_CASE_STRINGS),
        }

    def company(self) -> dict:
        return {
            **self.party(),
            "name": self.pick(EDGE_CASE_STRINGS),
            "supplier_flag": self.mostly("N", ["Y", "y", None], 0.4),
        }

    def customer(self) -> dict:
        name_chars = list(
            self.pick(["Ann Lee", "Annabel Leeds", "Bo Li", "Zoë 📦 Ode"])
        )
        for _ in range(self.random.randrange(3)):
            index = self.random.randrange(len(name_chars))
            name_chars[index : index + self.pick([0, 1])] = self.pick(
                ["", "x", "É", " ", "📦"]
            )
        return {
            **self.party(),
            "first_name": self.pick(EDGE_CASE_STRINGS),
            "last_name": self.pick(EDGE_CASE_STRINGS),
            "full_name": self.mostly(
                "".join(name_chars), [None, "", "     ", "ANN LEE  "]
            ),
            "dob": self.mostly(
                date(1980, 1, 1), [None, date(1900, 1, 1), date(1582, 10, 10)], 0.3
            ),
        }

    def price(self) -> dict:
        return {
            "row_id": self.some_id(1000),
            "unit_price": self.mostly(
                float(self.random.randint(1, 4)), EDGE_CASE_NUMBERS, 0.3
            ),
            "supplier_flag": self.mostly("Y", ["N", "y", None, "NULL"], 0.3),
        }

    def order(self) -> dict:
        order_date = self.some_day()
        return {
            "parent_order_num": self.pick([None, self.some_id(12), self.some_id(400)]),
            "order_type": self.mostly(
                self.pick(["COMPANY_PO", "COMPANY_SALES", "COMPANY_SALES"]), ORDER_TYPES
            ),
            "buyer": self.some_id(20),
            "seller": self.some_id(20),
            "prod_id": self.some_id(15),
            "ordered_by": self.some_id(3),
            "qty": self.mostly(
                float(self.random.randint(1, 3)),
                [number for number in EDGE_CASE_NUMBERS if number != 1e15],
            ),
            "unit_price": self.mostly(
                self.pick([2500.0, 19.99, 123456.789]),
                [None, -0.0, -2.0, 1.005, math.nan],
            ),
            "total_amount": self.pick(EDGE_CASE_NUMBERS),
            "order_date": self.mostly(order_date, EDGE_CASE_DATES),
            "shipping_address": self.pick(EDGE_CASE_STRINGS),
            "delivery_contact": self.pick(EDGE_CASE_STRINGS),
            "delivery_status": self.mostly(
                "Delivered", [None, "Open", "Shipped", "delivered", "NULL"], 0.35
            ),
            "delivered_date": self.mostly(
                order_date + timedelta(self.random.randint(-1, 9)),
                [None, *EDGE_CASE_DATES],
                0.3,
            ),
            "last_update_dt": self.mostly(
                date(2022, 7, self.random.randint(1, 5)), [None]
            ),
        }

    def log_line(self) -> str:
        seconds = self.random.randrange(6) * 1800 + self.pick([0, 0, 1, 1799])
        event_time = datetime.combine(self.some_day(), datetime.min.time()) + timedelta(
            seconds=seconds
        )
        timestamp = f"{event_time:%d/%b/%Y:%H:%M:%S}"
        edge_case_timestamps = [
            "",
            timestamp,
            f"[[{timestamp.upper()}",
            "[31/Feb/2021:00:00:00",
            "[01/Jan/2021:24:00:00",
            "[1/Jan/2021:00:00:00",
            "[01/Jan/2021:00:00:60",
            "[01/Foo/2021:00:00:00",
        ]
        user = self.pick([*LOGINS, *["user1"] * 15])
        fields = [
            self.mostly(
                f"10.0.0.{LOGINS.index(user) // 2}",
                ["", "-", "192.0.2.1", "192.0.2.1", "192.0.2.1"],
                0.4,
            ),
            self.mostly("-", ["", "#", "\t", "\x00", "\\"]),
            self.mostly(user, [""]),
            self.mostly(f"[{timestamp}", edge_case_timestamps, 0.1),
            self.mostly(
                "+0000]",
                [
                    "+0545]",
                    "-0030",
                    "+1800]]",
                    "+1801]",
                    "-0000]",
                    "+0060]",
                    "+05:45]",
                    "Z]",
                    "",
                ],
            ),
            self.pick(
                [
                    *REQUESTS * 4,
                    'GET /"a" HTTP/1.1',
                    "get /cart",
                    "-",
                    "",
                    " ",
                    '"',
                    "\\",
                ]
            ),
            (
                "500"
                if event_time.day == 2
                else self.mostly("200", ["404", "503", "5000", "50x", "-", ""])
            ),
            self.mostly(
                "512", ["-", "", "999999999999", "1000000000000", "-5", "1e3", "٣"]
            ),
            self.mostly("-", ["", '""', "\u2028", "x" * 30_000]),
            self.pick(USER_AGENTS),
        ]
        line = " ".join(self.wrapped(field, '"', " ") for field in fields)
        truncated_line = line[: self.random.randrange(len(line))]
        return self.mostly(
            line,
            ["", f"{line} ", f" {line}", f'{line}"', truncated_line, f"\ufeff{line}"],
            0.1,
        )

    def order_line(self, faulty: bool) -> str:
        valid_values = {
            "n": [
                "1",
                "-0",
                "007",
                "9223372036854775807",
                "-9223372036854775808",
                "NULL",
                None,
            ],
            "f": ["1", "-2.50", "1e3", "1.5E-2", "1e+400", "NULL", None],
            "d": ["2019-01-31", "2020-02-29", "0001-01-01", "9999-12-31", "NULL", None],
            "s": [
                text for text in EDGE_CASE_STRINGS if not set(text or "") & set("\r\n")
            ],
        }
        invalid_values = [
            "",
            " 1",
            "+1",
            "1.",
            ".5",
            "12,5",
            "NaN",
            "1d",
            "٣",
            "9223372036854775808",
            "2019-02-29",
            "2019-1-1",
        ]
        values = [
            self.mostly(
                self.pick(valid_values[type_code]), invalid_values, 0.05 * faulty
            )
            for type_code in "nnsnnnnfffdsssdd"
        ]
        line = "|".join(
            "" if value is None else self.wrapped(value, "'", "|") for value in values
        )
        return self.mostly(
            line,
            ["", f"{line}|", f"{line}'", line[: self.random.randrange(len(line))]],
            0.3 * faulty,
        )

    def old_order_line(self) -> str:
        order = {
            "order_num": self.some_id(600),
            **self.order(),
            "qty": 1.5,
            "unit_price": 2,
            "total_amount": None,
        }
        values = {
            **order,
            "order_type": self.pick(["COMPANY_PO", "COMPANY-SALES", None]),
        }
        values |= dict.fromkeys(["shipping_address", "delivery_contact"], "a|b")
        return "|".join(
            "" if value is None else self.wrapped(str(value), "'", "|")
            for value in values.values()
        )

    def inherited(
        self, id_column: str, key_column: str, id_count: int, make_attributes
    ) -> list[dict]:
        """Generate legacy rows with duplicate ids, colliding surrogate keys and frequent ties on update time."""
        rows = []
        for _ in range(2 * id_count):
            updated_at = self.pick([None, datetime(2020, 1, 1), datetime(2020, 1, 2)])
            surrogate_key = self.mostly(
                self.random.randint(1, id_count), [None, -(2**63)], 0.1
            )
            row = {
                **make_attributes(),
                id_column: self.some_id(id_count),
                key_column: surrogate_key,
                "rcd_update_dt": updated_at,
            }
            rows += self.mostly(
                [row],
                [[row, row], [row, {**row, "rcd_insert_dt": datetime(2019, 1, 1)}]],
                0.2,
            )
        return rows

    def inherited_order(self) -> dict:
        return {
            **self.order(),
            **{
                key: self.some_id(20) for key in ("buyer_key", "seller_key", "prod_key")
            },
        }

    def wrapped(self, field: str, quote: str, delimiter: str) -> str:
        if quote in field or delimiter in field or self.random.random() < 0.1:
            return quote + field.replace(quote, quote * 2) + quote
        return field

    def log_row(self) -> dict:
        start = datetime(2021, 3, 14, 1, 59) + timedelta(
            seconds=self.random.randrange(100)
        )
        return {
            "phase": self.pick(["EXTRACTION", "LOAD"]),
            "batch_id": self.mostly(self.random.randint(1, 30), [None]),
            "job_id": self.mostly(self.random.randint(1, 5), [None]),
            "strt_tms": self.mostly(start, [None]),
            "end_tms": self.mostly(
                start + timedelta(seconds=self.pick([-200, 0, 0.25, 5, 5, 7200.5])),
                [None],
            ),
            "status": self.mostly(
                "COMPLETE", [None, "complete", "RESTART", "STARTED", "ERROR"], 0.4
            ),
            "error_message": self.pick([None, "", "", " ", "failed"]),
            "bookmark": self.pick([None, "", "NULL", "COMPLETE", "AFTER_STG_LOAD"]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _RowGenerator(seed)

    def make_keys(column: str, count: int) -> list[dict]:
        return [{column: number} for number in (*range(1, count + 1), *EXTREME_IDS)]

    file_names = [
        "weblog_20210101020000.log",
        "weblog_20220704020000.log",
        "weblog_.log",
        "weblog_a b+%41=é[*].log",
        "weblog-1.log",
        "WEBLOG_1.LOG",
        "weblog_1.log.tmp",
        "weblog_1xlog",
        "007",
    ]
    logs = {name: [generator.log_line() for _ in range(400)] for name in file_names}
    logs["weblog_resent.log"] = logs[file_names[0]][:90] + [
        generator.log_line() for _ in range(10)
    ]
    logs["weblog_blank.log"] = [""]
    batch_log = [generator.log_row() for _ in range(400)]
    id_values = (*range(1, 9), 999)
    price_keys = [
        {"cu_id": company_id, "prod_id": product_id}
        for company_id in id_values
        for product_id in id_values
    ]
    return {
        "src_product": generator.extracts(make_keys("prod_id", 25), generator.product),
        "src_company": generator.extracts(make_keys("cu_id", 22), generator.company),
        "src_customer": generator.extracts(make_keys("do_id", 50), generator.customer),
        "src_price": generator.extracts(price_keys, generator.price),
        "src_orders": generator.extracts(make_keys("order_num", 400), generator.order),
        "weblog_lines": numbered(logs),
        "order_file_lines": numbered(
            {
                f"DATA_ORDERS_{n}.csv": [
                    generator.order_line(faulty=n > 1) for _ in range(80)
                ]
                for n in range(4)
            }
            | {"DATA_ORDERS_4.csv": [generator.old_order_line() for _ in range(300)]}
        ),
        "batch_log": batch_log
        + batch_log[:20]
        + [{**row, "logfile": "other"} for row in batch_log[20:30]],
        "job_config": [
            (job_id, name, phase)
            for job_id in range(1, 7)
            for name in ("Job", "JOB", None)
            for phase in ("EXTRACTION", "LOAD")
        ],
        "legacy_product": generator.inherited(
            "prod_id", "prod_key", 15, generator.product
        ),
        "legacy_company": generator.inherited("cu_id", "cu_key", 20, generator.company),
        "legacy_customer": generator.inherited(
            "do_id", "do_key", 20, generator.customer
        ),
        "legacy_price": [
            {**key, "row_key": generator.some_id(50), "cu_key": generator.some_id(20)}
            for key in price_keys
        ],
        "legacy_orders": generator.inherited(
            "order_num", "order_key", 200, generator.inherited_order
        ),
    }
