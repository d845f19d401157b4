"""Edge-case data for all seven input tables. Names, addresses and malformed lines are synthetic.

Values have low cardinality to produce duplicate keys and ranking ties. Submission counts are powers
of two, which keeps all sums exact and allows exact comparison of rounded results.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support.tables import change, make_fact, make_row
from weekbeat.columns import DELIVERY_COLS, SUBMISSIONS_COL
from weekbeat.periods import REPORT_DATE

NAMES = [
    "Alpha",
    "alpha ",
    " ALPHA\t",
    "",
    " ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines\r",
    "#hash <b>&</b>",
    "Ünï 🚲",
    "Ünï ～",
    "long " * 400,
]
AGENTS = ["hot"] * 8 + [
    "",
    "e1",
    "E1",
    "E1 ",
    None,
    None,
    *(f"A{i}" for i in range(12)),
]
EMAIL_ADDRESSES = [
    "ann@example.test",
    "ANN@example.test",
    " ann@example.test",
    "bo@example.test\n",
    "a@b.c|m",
    ".a@b.test",
    "a@b.test|",
    "_x%y@-.ab",
    "é@example.test",
    "",
    None,
]
MALFORMED_LINES = [
    None,
    "",
    ",,,,,,,,,,",
    ",".join(DELIVERY_COLS),
    '1,"open,10,a,2025-02-24,1,0,1,1,1,1',
    '1,in"side,10,a,2025-02-24,1,0,1,1,1,1',
    '"1","","10","","2025-02-24","1e2",-0.5,1,1,1,1',
    "1,x, 7,a,2025-02-24,1,0,1,1,1,1",
    "1,x,10,a,2025-02-30,1,0,1,1,1,1",
    "1,x,10,a,2025-02-24,NaN,0,1,1,1,1e999",
    "9223372036854775808,x,-9223372036854775808,a,2025-02-24,1,0,1,1,1,1",
    "1,x,10,a,2025-02-24,1,0,1,1,1,1,extra",
]


class _RandomValueGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def project(self) -> int | None:
        return self.pick(
            1, 1, 1, 1, 1, 2, 2, 3, 3, 4, 5, -6, 2**40, None, self.randrange(7, 20)
        )

    def day(self) -> date | None:
        if self.random() < 0.04:
            return self.pick(
                None, date(1970, 1, 1), date(1969, 12, 28), date(2030, 1, 1)
            )
        return REPORT_DATE - timedelta(days=self.randrange(-1, self.pick(16, 150)))

    def moment(self) -> datetime:
        offset = timedelta(
            days=7 * self.randrange(13), hours=self.pick(-1, 0, 5, 6, 30)
        )
        return datetime(2024, 12, 16) + offset

    def delivery(self) -> dict:
        project = self.project()
        default_name = NAMES[(project or 0) % len(NAMES)]
        return {
            "project": project,
            "name": default_name if self.random() < 0.7 else self.pick(None, *NAMES),
            "workflow": self.pick(10, 10, 10, 11, 12, 0, -13, None),
            "agent": self.choice(AGENTS),
            "day": self.day(),
            "submissions": self.pick(1, 2, 4, 4, 8, 64, 128, 0, -4, None),
            "rejections": self.pick(0, 0, 0, 1, 1, 2, 40, -1, None),
            "minutes": self.pick(
                0.5, 1, 2, 2, 2, 3, 3, 4, 0, -2, None, self.pick(5, 9, 30, 700)
            ),
            "first_good": self.pick(0, 50, 100, 100, 101, None),
            "score": self.pick(None, None, None, 0, 80, 80, 92.5, 100, 120, -5),
            "rework": self.pick(0, 0, 0, 0.25, 3, None),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 5
        return self.sample(rows, len(rows))

    def line(self, facts: list[dict]) -> str | None:
        if self.random() < 0.25:
            return self.choice(MALFORMED_LINES)
        record = {
            **self.pick(
                self.choice(facts), self.choice(facts), make_fact(**self.delivery())
            )
        }
        if self.random() < 0.2:
            record[SUBMISSIONS_COL] = 5
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record[name] for name in DELIVERY_COLS)
        return buffer.getvalue().removesuffix("\r\n")

    def sheet(self) -> list | None:
        header = [
            "project_group_id",
            " Week_Start ",
            "TARGET_SUBMISSIONS",
            "week_start",
        ]
        rows = [
            self.pick(header, header, header, header[:2], [None, *header], [], None)
        ]
        for _ in range(self.randrange(8)):
            cells = [
                self.pick("1", "1", " 2", "003", "99", "-6", "total", None),
                self.pick("2025-02-24", "2025-02-17 ", "2025-02-18", "2025-2-24", ""),
                self.pick("100", "1,200", " 7 ", "0", "1.5", "9" * 16),
                "note",
                "beyond the header",
            ]
            rows.append(self.pick(cells, cells[:3], cells[:3], cells[:1], [], None))
        plan_range = {"range_name": "Plan", "cell_rows": rows}
        null_range = {"range_name": None, "cell_rows": None}
        return self.pick(
            *[[plan_range]] * 6,
            [plan_range, null_range],
            [null_range, plan_range],
            [None],
            [],
            None,
        )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate reproducible edge-case rows, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    facts = [make_fact(**rng.delivery(), loaded_at=rng.moment()) for _ in range(1500)]
    change_kinds = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT", "touch"]
    changes = [
        change(i, rng.choice(change_kinds), rng.moment(), **rng.delivery())
        for i in range(300)
    ]
    return {
        "agent_productivity": rng.with_copies(facts),
        "productivity_changes": rng.with_copies(changes),
        "load_batches": [_make_load_batch(rng, i) for i in range(-2, 60)],
        "load_lines": rng.with_copies(_lines(rng, facts)),
        "sheet_responses": rng.with_copies(_make_sheet_responses(rng)),
        "report_recipients": [_make_recipient(rng, i * 9_999) for i in range(-5, 120)],
        "report_requests": rng.with_copies(
            [_make_report_request(rng, i) for i in range(200)]
        ),
    }


def _make_load_batch(rng: _RandomValueGenerator, batch_id: int) -> dict:
    dataset, table = rng.pick(
        ("ops", "daily"), ("ops", "a.b"), ("ops.a", "b"), ("x/y", "z=1")
    )
    valid_dispositions = [
        "WRITE_APPEND",
        "WRITE_APPEND",
        "WRITE_TRUNCATE",
        "WRITE_EMPTY",
    ]
    disposition = rng.pick(
        *valid_dispositions, *valid_dispositions, "write_append", "", None
    )
    return make_row("load_batches", batch_id, dataset, table, disposition, rng.moment())


def _lines(rng: _RandomValueGenerator, facts: list[dict]) -> list[dict]:
    line_no_sequences = (
        [],
        [1],
        [1, 2, 3],
        [1, 2, 3],
        [1, 3],
        [0, 2],
        [-1, 2**40],
        range(1, 70),
    )
    return [
        make_row("load_lines", batch_id, line_no, rng.line(facts))
        for batch_id in [*range(64), 2**33]
        for line_no in rng.choice(line_no_sequences)
    ]


def _make_sheet_responses(rng: _RandomValueGenerator) -> list[dict]:
    base = "https://sheets.example.test/spreadsheets/d"
    urls = [
        f"{base}/Plan/edit",
        f"{base}/plan",
        f"{base}//edit",
        f"{base}/",
        base,
        "",
        None,
    ]
    return [
        make_row(
            "sheet_responses",
            fetch_id,
            attempt,
            rng.choice(urls),
            rng.moment(),
            rng.pick(200, 200, 429, 500),
            rng.sheet(),
        )
        for fetch_id in range(60)
        for attempt in rng.sample(range(5), rng.randint(1, 3))
    ]


def _make_recipient(rng: _RandomValueGenerator, recipient_id: int) -> dict:
    name = rng.pick("Ann", "O'Neil <ops>", "", " ", None)
    recipient_type = rng.pick("to", "to", "cc", "CC", "To", "bcc", " to", None)
    address = rng.choice(EMAIL_ADDRESSES)
    return make_row(
        "report_recipients", recipient_id, rng.project(), name, address, recipient_type
    )


def _make_report_request(rng: _RandomValueGenerator, event_id: int) -> dict:
    edge_case_date = rng.pick(
        "2025-02-30", "2025-3-3", "", "1970-01-03", "0001-01-01", "' OR 1=1 --"
    )
    as_of = rng.pick(None, None, "2025-03-03", str(rng.day()), edge_case_date)
    days = rng.pick(None, None, 1, 2, 7, 14, 60, 366, 367, 0, -7, 2**31 - 1)
    return make_row(
        "report_requests", event_id, rng.moment(), rng.project(), as_of, days
    )
