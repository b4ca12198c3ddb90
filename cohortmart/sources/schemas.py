"""Explicit schemas for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(**columns: str) -> StructType:
    """Build a nullable schema from type names. Unlike DDL parsing, this needs no Spark session."""
    return StructType(
        [StructField(name, _SPARK_TYPES[dtype]) for name, dtype in columns.items()]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns in schema order. Missing columns raise instead of becoming null."""
    return df.select(target_schema.names).to(target_schema.toNullable())


# One row per member, team and term, though the source system does not enforce uniqueness.
ROSTER = schema(
    contact_id="string",
    lab_term="string",
    team_member_created="date",
    term_venture_stage="string",
    first_name="string",
    last_name="string",
    preferred_email="string",
    sma_registration_email="string",
    permanent_email="string",
    secondary_email="string",
    team="string",
    account_id="string",
    team_vp_cohort="string",
    team_lead="boolean",
    primary_industry="string",
    secondary_industry="string",
    school_affiliation_1="string",
    school_affiliation_2="string",
    home_affiliation="string",
    outside_affiliation="string",
    affiliation_from_sso="string",
    gender="string",
    race_ethnicity="string",
)

# Advising sessions from the scheduling service.
BOOKINGS = schema(
    id="string",
    booker="string",
    booker_email="string",
    created_at="timestamp_ntz",
    starting_at="timestamp_ntz",
)

# Scheduled events, one row per id.
CALENDAR = schema(id="bigint", starts_at="timestamp_ntz")

# Event tickets. attendee_id identifies the ticket, not the person.
REGISTRATIONS = schema(
    event_id="bigint",
    attendee_id="bigint",
    first_name="string",
    last_name="string",
    email="string",
    created_at="timestamp_ntz",
)

# The expert bookings export, in CSV column order.
EXPERT_RAW = schema(
    id="bigint",
    slot="string",
    university_affiliation_from_expert_2_from_slot="string",
    expert_type_from_expert_from_slot="string",
    url="string",
    unique_id="string",
    full_name_from_expert_from_slot="string",
    primary_vertical_from_expert_from_slot="string",
    location_from_slot="string",
    specific_location_from_slot="string",
    start_local_from_slot="timestamp_ntz",
    end_local_from_slot="timestamp_ntz",
    created="timestamp_ntz",
    start_iso_no_tz_from_slot="string",
    end_iso_no_tz_from_slot="string",
    expert_from_slot="string",
    expert_email_from_slots="string",
    student_name="string",
    student_email="string",
    agenda="string",
    primary_school_college="string",
    which_university_or_organization_are_you_a_part_of="string",
    student_status="string",
    graduation_year="string",
    venture_name="string",
    short_venture_description="string",
    num="int",
    email_address_from_expert_from_slot_2="string",
    pitch_deck_or_other_materials="string",
    start_iso_no_tz_from_slot_copy="string",
    no_show_tracking="string",
    created_2="timestamp_ntz",
    feedback="string",
    send_reminder_24h="string",
    reminder_sent="string",
)

# Unparsed CSV records from the same export. record_no increases in export order.
EXPERT_EXPORT = schema(record_no="bigint", file_name="string", csv_text="string")

# Expert bookings across all academic years. IDs may be duplicated or missing.
EXPERT_BOOKINGS = schema(
    unique_id="string",
    booker="string",
    booker_email="string",
    booker_affiliation="string",
    booker_school="string",
    booker_grad_year="int",
    startup="string",
    startup_description="string",
    question="string",
    expert="string",
    expert_vertical="string",
    expert_school="string",
    expert_type="string",
    created_at="timestamp_ntz",
    starting_at="timestamp_ntz",
    duration="int",
    location_type="string",
    academic_year="string",
)

# One row per member.
MEMBER_DIM = schema(
    contact_id="string",
    first_name="string",
    last_name="string",
    full_name="string",
    first_team="string",
    last_team="string",
    preferred_email_norm="string",
    sma_registration_email_norm="string",
    permanent_email_norm="string",
    secondary_email_norm="string",
    gender="string",
    race_ethnicity="string",
    school_1="string",
    school_2="string",
    first_term="string",
    last_term="string",
    first_term_venture_stage="string",
    last_term_venture_stage="string",
    join_date="date",
)

# One row per booking or ticket. student_id references the matched member, if any.
ACTIVITY = schema(
    event_key="string",
    source_system="string",
    source_record_id="string",
    event_type="string",
    booker_name="string",
    booker_email_norm="string",
    booked_at="timestamp_ntz",
    event_at="timestamp_ntz",
    student_id="string",
)

# All seven KPIs in long format.
KPI_REPORT = schema(
    kpi="string",
    slice="string",
    members="bigint",
    cumulative_members="bigint",
    activated="bigint",
    min_event_at="timestamp_ntz",
    max_event_at="timestamp_ntz",
    activation_rate="double",
)

RAW_TABLES = {
    "roster": ROSTER,
    "bookings": BOOKINGS,
    "calendar": CALENDAR,
    "registrations": REGISTRATIONS,
    "expert_raw": EXPERT_RAW,
    "expert_export": EXPERT_EXPORT,
    "expert_bookings": EXPERT_BOOKINGS,
}
