"""Generate random raw tables that are far dirtier than real ones. All values are synthetic.

Values come from small pools, so ties, duplicates and boundary values are common. Nullable columns
are often null, and keys are skewed: the first value in each key's pool is on a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from cohortmart.mart.members import ROSTER_EMAILS
from cohortmart.sources import schemas
from tests.support import ts

TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "b",
    "Émile",
    "🙂",
    "ｚ",
    "all",
    "unknown",
    'say "hi",\nbye\\',
]
TERMS = [
    *["2025 Fall", "2026 Spring", "2026 Summer"] * 4,
    *["2023 Spring", "2024 Fall", "2025 Spring", "2025 Summer"] * 2,
    *[
        "2026 Fall",
        "2025 fall",
        "2026 Spring ",
        "2026 Fall & Summer",
        "2025 Winter",
        "Fall 2025",
    ],
    *["", " 2025 Fall", "20255 Fall", "2025Fall"],
]
SCHOOLS = [
    "Metro Law",
    "Metro Law",
    "metro college",
    "METRO LAW",
    "Metro",
    " Metro Law",
    "",
    "all",
]
JOIN_DATES = [
    date.fromisoformat(day)
    for day in "2024-02-29 2025-08-01 2025-08-02 2025-09-01 2026-01-01 2026-05-01 2026-05-31 "
    "2026-06-01 2026-07-01".split()
]
YEARS = ["2027"] * 20 + [
    "",
    " 2026 ",
    "+7",
    "-1",
    " ",
    "n/a",
    "2026.5",
    "1234567890",
    "2026\n",
]
OUTCOMES = ["Attended", "attended ", "No show", " NO SHOW", "Cancelled", ""]


class MessyRowGenerator(random.Random):
    """Random generator for messy test rows and their values."""

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def key(self, cardinality):
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def email(self, cardinality=260):
        clean = f"m{self.key(cardinality)}@x.test"
        variants = [
            clean.upper(),
            f" {clean} ",
            f"{clean}\t",
            f"{clean}\N{NO-BREAK SPACE}",
            "",
            "  ",
        ]
        return self.choice([clean] * 12 + variants + [clean.replace("m", "🙂")])

    def time(self):
        base_date = self.choice([*JOIN_DATES, date(2026, 6, 30), date(2026, 9, 1)])
        days = self.choice([0, 0, 7, 30, 30, 60, self.randrange(-40, 100)])
        minutes = self.choice([0, 0, 15, 30, 720, 720])
        seconds = self.choice([0, 0, 0, -1, 1])
        return ts(str(base_date)) + timedelta(
            days=days, minutes=minutes, seconds=seconds
        )

    def iso(self, timestamp):
        clean = timestamp.isoformat()
        out_of_range = ["2026-02-30T10:00:00", "2026-02-03T24:00:00"]
        invalid = ["", "#ERROR", *out_of_range, str(timestamp), f"{clean}Z"]
        return self.choice([clean, clean.replace("T", '"T"')] * 40 + invalid)

    def rows(self, schema, count, generate_values, filled=()):
        """Generate rows with random nulls outside the `filled` columns, then append duplicates.

        String columns that `generate_values` does not set get arbitrary text.
        """
        string_columns = [
            field.name for field in schema if field.dataType.typeName() == "string"
        ]
        rows = []
        for _ in range(count):
            row = {
                name: self.choice(TEXTS) for name in string_columns
            } | generate_values()
            rows.append(
                {k: v if k in filled else self.maybe(v) for k, v in row.items()}
            )
        return rows + self.choices(rows, k=count // 8)

    def enrolment(self):
        return {
            "contact_id": f"c{self.key(70)}",
            "lab_term": self.choice(TERMS),
            "team_member_created": self.choice(JOIN_DATES),
            "account_id": self.choice([f"t{self.randrange(70)}"] * 3 + [""]),
            "team_lead": self.random() < 0.5,
            "school_affiliation_1": self.choice(SCHOOLS),
        } | {name: self.choice([self.email(200), None]) for name in ROSTER_EMAILS}

    def booking(self):
        return {
            "id": f"b{self.key(300)}",
            "booker_email": self.email(),
            "created_at": self.time(),
            "starting_at": self.time(),
        }

    def registration(self):
        return {
            "event_id": self.key(45),
            "attendee_id": self.key(25),
            "email": self.email(),
            "created_at": self.time(),
        }

    def exported(self):
        start = self.time()
        seconds = self.choice([1800, 1770, 3600, 0, -30, 86400 * 9])
        return {
            "id": self.randrange(-5, 10**12),
            "num": self.randrange(9),
            "unique_id": f"x{self.key(150)}",
            "full_name_from_expert_from_slot": f"expert {self.key(9)}",
            "student_email": self.email(),
            "start_local_from_slot": start,
            "created": self.time(),
            "start_iso_no_tz_from_slot": self.iso(start),
            "end_iso_no_tz_from_slot": self.iso(start + timedelta(seconds=seconds)),
            "graduation_year": self.choice(YEARS),
            "no_show_tracking": self.choice(OUTCOMES),
        }

    def stored(self):
        return {
            "unique_id": f"x{self.key(200)}",
            "expert": f"expert {self.key(9)}",
            "booker_email": self.email(),
            "created_at": self.time(),
            "starting_at": self.time(),
            "duration": self.choice([15, 30, 30, 60, 0, -30, 50000]),
            "academic_year": self.choice(
                ["2023-2024", "2024-2025", "2025-2026", "", "a/b=c %"]
            ),
        }

    def record(self, row):
        text = csv_record(row)
        malformed = [
            f"{text},",
            text.partition(",")[2],
            f'{text}"',
            f"1.5{text}",
            "9" * 20 + text,
        ]
        return self.choice([text] * 20 + malformed)


def csv_record(row):
    """Serialize a row as a CSV record in the export tool's format."""

    def format_field(value):
        if value is None or isinstance(value, int | datetime):
            return "" if value is None else str(value)
        needs_quotes = value == "" or any(character in value for character in '",\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(row.get(name)) for name in schemas.EXPERT_RAW.names)


def generate_messy_tables(seed):
    rng = MessyRowGenerator(seed)
    later_export = rng.rows(schemas.EXPERT_RAW, 80, rng.exported)
    registration_keys = ("event_id", "attendee_id")
    return {
        "roster": rng.rows(schemas.ROSTER, 260, rng.enrolment),
        "bookings": rng.rows(schemas.BOOKINGS, 700, rng.booking, filled=["id"]),
        "calendar": [(event_id, rng.maybe(rng.time())) for event_id in range(40)],
        "registrations": rng.rows(
            schemas.REGISTRATIONS, 1200, rng.registration, registration_keys
        ),
        "expert_raw": rng.rows(schemas.EXPERT_RAW, 300, rng.exported),
        "expert_bookings": rng.rows(schemas.EXPERT_BOOKINGS, 300, rng.stored),
        "expert_export": [
            (record_no, f"part{record_no % 3}.csv", rng.record(row))
            for record_no, row in enumerate(later_export)
        ],
    }
