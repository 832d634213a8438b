"""Client lookup by email address and phone number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim, when

from forecourt.functions.payload import supplied_text, with_payload_entries
from forecourt.functions.text import ascii_lower, matches
from forecourt.operators.frames import with_match_flag
from forecourt.plans.writes.requests import is_request
from forecourt.schema.tables import PHONE_FORMAT
from forecourt.sources.tables import Source, open_tables

# Placeholder values that staff enter when a client provides no contact details.
PLACEHOLDER_EMAIL = "none@unknown.example"
PLACEHOLDER_PHONE = "+999000000000"


def find_clients_by_contact(spark: SparkSession, source: Source) -> DataFrame:
    """Find existing clients whose email or phone matches a new registration."""
    tables = open_tables(spark, source)
    registrations = tables["write_requests"].filter(
        is_request("insert", "client_records")
    )
    contacts = with_payload_entries(registrations).select(
        supplied_text("email").alias("email"), supplied_text("phone").alias("phone")
    )
    return clients_with_contacts(tables["client_records"], contacts)


def clients_with_contacts(clients: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the clients whose ``email`` or ``phone`` has an exact match in ``contacts``."""
    flagged_df = clients.select("id", "firstname", "lastname", "email", "phone")
    for column in ("email", "phone"):
        flagged_df = with_match_flag(
            flagged_df, contacts.select(column), f"by_{column}"
        )
    return flagged_df.filter("by_email OR by_phone")


def usable_email() -> Column:
    """Return the trimmed, lowercased email, or null if it lacks an ``@`` or is the placeholder."""
    email = ascii_lower(trim("email"))
    return when(email.contains("@") & (email != PLACEHOLDER_EMAIL), email)


def usable_phone(phone: Column) -> Column:
    return when(matches(phone, PHONE_FORMAT) & (phone != PLACEHOLDER_PHONE), phone)
