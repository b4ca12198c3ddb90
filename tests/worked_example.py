"""Example programme data small enough to verify by hand. Each row exercises one rule.

All names and email addresses are fictional. The as-of time is 2026-06-30 12:00.
"""

from datetime import date

from cohortmart.mart.members import ROSTER_EMAILS
from tests.support import ts


def enrolment(contact_id, term, created_date, team, name, school, *emails):
    return {
        "contact_id": contact_id,
        "lab_term": term,
        "team_member_created": created_date and date.fromisoformat(created_date),
        "team": team,
        "first_name": name[0],
        "last_name": name[1],
        "school_affiliation_1": school,
    } | dict(zip(ROSTER_EMAILS, emails))


def booking(booking_id, email, start_time):
    return {
        "id": booking_id,
        "booker_email": email,
        "starting_at": start_time and ts(start_time),
    }


def exported(unique_id, email, start_time, start_iso=None, end_iso=None, year=None):
    return {
        "unique_id": unique_id,
        "student_email": email,
        "start_local_from_slot": start_time and ts(start_time),
        "start_iso_no_tz_from_slot": start_iso,
        "end_iso_no_tz_from_slot": end_iso,
        "graduation_year": year,
    }


def stored(unique_id, email, start_time, academic_year):
    return {
        "unique_id": unique_id,
        "booker_email": email,
        "starting_at": ts(start_time),
        "academic_year": academic_year,
    }


ADA = ("Ada", "Lee")
BO = ("Bo", "")
CY = ("Cy", "Ng")
ED = ("Ed", "Wu")
GI = ("Gi", "Ma")
LAW, COLLEGE = "Metro Law", "Metro College"

ROSTER = [
    # Ada changes her email and lists Bo's at the lowest match priority.
    enrolment("c1", "2024 Fall", "2024-09-10", "Alpha", ADA, COLLEGE, "old@x"),
    enrolment(
        "c1",
        "2026 Spring",
        "2026-01-20",
        "Beta",
        ADA,
        LAW,
        " Ada@X ",
        None,
        None,
        "bo@x",
    ),
    enrolment(
        "c2",
        "2025 Fall",
        "2025-09-05",
        "Gamma",
        BO,
        "metro college",
        "bo@x",
        "bo.reg@x",
    ),
    # Cy's latest row clears the preferred email and shares another with c8 at the same priority.
    enrolment("c3", "2025 Fall", "2025-09-20", "Delta", CY, LAW, "cy@x"),
    enrolment(
        "c3",
        "2026 Summer",
        "2026-06-01",
        "Delta",
        CY,
        LAW,
        "",
        None,
        "home@x",
        "cy.alt@x",
    ),
    # Joined too recently to be in an activation cohort, and has an empty name.
    enrolment("c4", "2026 Summer", "2026-06-15", "", ("", ""), COLLEGE, "di@x"),
    # Not affiliated with a home school, and has a whitespace-only email.
    enrolment(
        "c5", "2026 Spring", "2026-02-01", "Zeta", ED, "Metro", "ed@x", "", "", " "
    ),
    enrolment("c6", "2025 Winter", "2025-12-01", "Eta", ("Fe", "Oh"), LAW, "fe@x"),
    # Already enrolled for the next academic year.
    enrolment("c7", "2026 Spring", "2026-02-10", "Theta", GI, LAW, "gi@x"),
    enrolment("c7", "2026 Fall", "2026-06-20", "Iota", GI, LAW, "gi@x"),
    enrolment(
        "c8",
        "2025 fall",
        "2025-09-08",
        "Kappa",
        ("Hu", "Li"),
        LAW,
        "hu@x",
        None,
        "home@x",
    ),
    enrolment(None, "2025 Fall", "2025-09-09", "Mu", ("No", "Id"), LAW, "no@x"),
]

TABLES = {
    "roster": ROSTER,
    "bookings": [
        booking("o1", "ADA@x", "2026-06-10 09:00"),
        booking("o2", "bo@x", "2025-10-05 00:00"),
        booking("o3", "old@x", "2024-09-15 10:00"),
        booking("o4", "", "2026-03-01 10:00"),
        booking("o5", None, "2026-03-02 10:00"),
        booking("o6", "di@x", "2026-07-02 10:00"),
        booking("o7", "gi@x", "2026-05-31 12:00"),
    ],
    "expert_raw": [
        exported(
            *("a1", "home@x", "2025-10-20 09:00"),
            *('2025-10-20"T"09:00:00', '2025-10-20"T"09:29:30', "2027"),
        ),
        exported("a2", "bo.reg@x", "2025-09-01 00:00", "2025-09-01T00:00:00", year=""),
        exported("a3", "ada@x", "2025-08-31 23:59", year="n/a"),
        exported("a4", "ada@x", "2026-09-01 00:00"),
        exported("a5", "ada@x", None),
    ],
    "expert_bookings": [
        stored("h1", "ada@x", "2024-09-20 10:00", "2024-2025"),
        stored("z9", "ada@x", "2025-11-01 10:00", "2025-2026"),
        stored("a1", "nobody@x", "2025-05-01 10:00", None),
    ],
    "calendar": [(1, ts("2025-09-12 18:00")), (2, ts("2026-06-20 18:00"))],
    "registrations": [
        (1, 1, "Bo", None, "bo@x"),
        (2, 1, "Cy", "Ng", "cy.alt@x"),
        (2, 1, "Cy", "Ng", "cy.alt@x"),
        (2, 2, "Ed", "Wu", "ed@x"),
        (9, 3, "Ada", "Lee", "ada@x"),
    ],
}
