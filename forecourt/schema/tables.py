"""Schemas and constraints for the dealer network's landing tables."""

from dataclasses import replace

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from forecourt.schema.model import (
    CASCADE,
    RESTRICT,
    Field,
    ForeignKey,
    Table,
    UniqueKey,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampType()

# Allowed values for the four enum columns in car_profiles.
CATEGORIES = ("new", "used")
BODY_TYPES = ("coupe", "wagon", "sedan", "suv", "hatchback", "convertible")
TRANSMISSIONS = ("automatic", "manual", "robot", "DSG")
ENGINES = ("petrol", "diesel", "hybrid", "electric")

# The three entity types stored in the lookups table.
LOOKUP_KINDS = ("services", "features", "media_types")

# Regex patterns for VINs, title document numbers, E.164 phone numbers and dealer emails.
VIN_FORMAT = r"[A-HJ-NPR-Z0-9]{17}"
PTS_FORMAT = r"[0-9]{15}"
PHONE_FORMAT = r"\+[1-9][0-9]{7,14}"
EMAIL_FORMAT = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

_CREATED_AT = Field(
    "created_at", TIMESTAMP, "When the row was added.", defaults_to_now=True
)
_UPDATED_AT = Field(
    "updated_at", TIMESTAMP, "When the row last changed.", defaults_to_now=True
)

CARS = Table(
    "cars",
    "One row per vehicle, known by its vehicle number and its title document.",
    (
        Field("id", ID, "Generated id of the car."),
        Field(
            "vin",
            TEXT,
            "Vehicle identification number.",
            max_length=17,
            pattern=VIN_FORMAT,
        ),
        Field(
            "pts",
            TEXT,
            "Number of the title document.",
            max_length=15,
            pattern=PTS_FORMAT,
        ),
    ),
    key=("id",),
    unique_keys=(UniqueKey("vin"), UniqueKey("pts")),
    generated_id=True,
)

DEALERS = Table(
    "dealers",
    "One row per dealer, with its contact details.",
    (
        Field("dealer_id", ID, "Generated id of the dealer."),
        Field("dealer_name", TEXT, "Trading name.", max_length=50, non_blank=True),
        Field(
            "dealer_showroom_address",
            TEXT,
            "Where to visit.",
            max_length=100,
            non_blank=True,
        ),
        Field(
            "dealer_phone",
            TEXT,
            "Phone in E.164 form.",
            max_length=16,
            pattern=PHONE_FORMAT,
        ),
        Field(
            "dealer_email",
            TEXT,
            "Where to write.",
            max_length=100,
            pattern=EMAIL_FORMAT,
        ),
    ),
    key=("dealer_id",),
    unique_keys=(UniqueKey("dealer_name"),),
    generated_id=True,
)

CLIENTS = Table(
    "client_records",
    "One row per person who buys, owns or brings in a car.",
    (
        Field("id", ID, "Generated id of the client."),
        Field("firstname", TEXT, "Given name.", max_length=50, non_blank=True),
        Field("lastname", TEXT, "Family name.", max_length=50, non_blank=True),
        Field(
            "email",
            TEXT,
            "Email in any form; may be shared.",
            required=False,
            max_length=120,
        ),
        Field(
            "phone", TEXT, "Phone in E.164 form.", max_length=16, pattern=PHONE_FORMAT
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    key=("id",),
    generated_id=True,
)

LOOKUPS = Table(
    "lookups",
    "The lists of workshop services, equipment options and media types, stacked.",
    (
        Field("id", ID, "Generated id of the entry."),
        Field("kind", TEXT, "The list: services, features or media_types."),
        Field(
            "name",
            TEXT,
            "Name, unique within its list.",
            max_length=255,
            non_blank=True,
        ),
        replace(_CREATED_AT, required_where="kind = 'media_types'"),
        replace(_UPDATED_AT, required_where="kind = 'media_types'"),
    ),
    key=("id",),
    unique_keys=(UniqueKey("name", within=("kind",)),),
    generated_id=True,
)

PROFILES = Table(
    "car_profiles",
    "A car's attributes and current list price; at most one row per car.",
    (
        Field("car_id", ID, "The car described."),
        Field(
            "model", TEXT, "Model name.", required=False, max_length=100, non_blank=True
        ),
        Field(
            "date_of_production", DateType(), "Day the car was built.", required=False
        ),
        Field("category", TEXT, "New or used.", required=False, labels=CATEGORIES),
        Field("color", TEXT, "Paint colour.", required=False, max_length=100),
        Field("bodywork", TEXT, "Body style.", required=False, labels=BODY_TYPES),
        Field("price", MONEY, "Current list price.", sign=">= 0"),
        Field(
            "transmission",
            TEXT,
            "Kind of gearbox.",
            required=False,
            labels=TRANSMISSIONS,
        ),
        Field("engine", TEXT, "What powers the car.", required=False, labels=ENGINES),
        Field(
            "engine_volume",
            IntegerType(),
            "Displacement in cc; null without a combustion engine.",
            required=False,
            sign="> 0",
        ),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    key=("car_id",),
    foreign_keys=(ForeignKey(("car_id",), "cars", ("id",), RESTRICT),),
)

CARS_DEALERS = Table(
    "cars_dealers",
    "Which dealers offer which cars. A link stays after the car is sold.",
    (
        Field("car_id", ID, "The car offered."),
        Field("dealer_id", ID, "The dealer offering it."),
    ),
    key=("car_id", "dealer_id"),
    foreign_keys=(
        ForeignKey(("car_id",), "cars", ("id",), CASCADE),
        ForeignKey(("dealer_id",), "dealers", ("dealer_id",), CASCADE),
    ),
    repeats=True,
)

SALES = Table(
    "car_sales",
    "The sale of a car to a client by a dealer; a car is sold at most once.",
    (
        Field("id", ID, "Generated id of the sale."),
        Field("car_id", ID, "The car sold."),
        Field("client_id", ID, "The buyer."),
        Field("dealer_id", ID, "The seller."),
        Field("sale_price", MONEY, "Price paid.", sign=">= 0"),
        Field("sold_at", TIMESTAMP, "When the sale was made.", defaults_to_now=True),
        Field("recorded_at", TIMESTAMP, "When the sale was entered."),
    ),
    key=("id",),
    unique_keys=(UniqueKey("car_id"),),
    foreign_keys=(
        ForeignKey(("car_id",), "cars", ("id",), RESTRICT),
        ForeignKey(("client_id",), "client_records", ("id",), RESTRICT),
        ForeignKey(("dealer_id",), "dealers", ("dealer_id",), RESTRICT),
    ),
    generated_id=True,
    repeats=True,
)

CAR_LINKS = Table(
    "car_links",
    "A car's links to workshop services, equipment options and clients, stacked.",
    (
        Field("car_id", ID, "The car."),
        Field("service_id", ID, "The workshop service done.", required=False),
        Field("feature_id", ID, "The equipment option fitted.", required=False),
        Field("client_id", ID, "An owner or user of the car.", required=False),
        replace(
            _CREATED_AT,
            required_where="service_id IS NOT NULL OR client_id IS NOT NULL",
        ),
        replace(_UPDATED_AT, required_where="client_id IS NOT NULL"),
    ),
    key=("car_id", "service_id", "feature_id", "client_id"),
    foreign_keys=(
        ForeignKey(("car_id",), "cars", ("id",), CASCADE),
        ForeignKey(("service_id",), "lookups", ("id",), CASCADE, kind="services"),
        ForeignKey(("feature_id",), "lookups", ("id",), CASCADE, kind="features"),
        ForeignKey(("client_id",), "client_records", ("id",), CASCADE),
    ),
    repeats=True,
)

MEDIA = Table(
    "media",
    "A car's files. Their bytes live in object storage.",
    (
        Field("id", ID, "Generated id of the file."),
        Field("media_type_id", ID, "What sort of file it is."),
        Field("car_id", ID, "The car it shows."),
        Field(
            "storage_key",
            TEXT,
            "Key of the stored object; may be shared.",
            non_blank=True,
        ),
        Field("filename", TEXT, "Name shown to people.", required=False),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    key=("id",),
    foreign_keys=(
        ForeignKey(
            ("media_type_id",), "lookups", ("id",), RESTRICT, kind="media_types"
        ),
        ForeignKey(("car_id",), "cars", ("id",), CASCADE),
    ),
    generated_id=True,
    repeats=True,
)

ALBUMS = Table(
    "photo_albums",
    "Named collections of one car's files.",
    (
        Field("id", ID, "Generated id of the album."),
        Field("name", TEXT, "Title of the album.", max_length=255, non_blank=True),
        Field("car_id", ID, "The car it shows."),
    ),
    key=("id",),
    foreign_keys=(ForeignKey(("car_id",), "cars", ("id",), CASCADE),),
    generated_id=True,
)

ALBUM_ENTRIES = Table(
    "album_media",
    "Which files are in which albums.",
    (
        Field("album_id", ID, "The album."),
        Field("car_id", ID, "The car that both the album and the file must belong to."),
        Field("media_id", ID, "The file."),
    ),
    key=("album_id", "media_id"),
    foreign_keys=(
        ForeignKey(("album_id", "car_id"), "photo_albums", ("id", "car_id"), CASCADE),
        ForeignKey(("media_id", "car_id"), "media", ("id", "car_id"), CASCADE),
    ),
    repeats=True,
)

WRITE_REQUESTS = Table(
    "write_requests",
    "Inserts, updates and deletes that wait to be applied.",
    (
        Field("request_id", ID, "Rises with arrival."),
        Field("batch_id", ID, "Shared by requests sent together."),
        Field("requested_at", TIMESTAMP, "The write's own idea of now."),
        Field("table_name", TEXT, "The table to change."),
        Field("verb", TEXT, "insert, update or delete."),
        Field("car_id", ID, "The car meant or referred to.", required=False),
        Field("client_id", ID, "The client meant or referred to.", required=False),
        Field("dealer_id", ID, "The dealer meant or referred to.", required=False),
        Field("media_id", ID, "The file meant.", required=False),
        Field("album_id", ID, "The album meant.", required=False),
        Field("lookup_id", ID, "The list entry meant.", required=False),
        Field(
            "payload",
            TEXT,
            "JSON object from column names to text or null.",
            required=False,
        ),
    ),
    key=("request_id",),
    repeats=True,
)

LINKED_REQUESTS = replace(
    WRITE_REQUESTS,
    name="linked_requests",
    description="Write requests that may refer to the rows that earlier ones insert.",
    fields=(
        *WRITE_REQUESTS.fields,
        *(
            Field(
                f"{entity}_ref",
                ID,
                f"The request that generates {entity}_id.",
                required=False,
            )
            for entity in ("car", "client", "dealer", "media", "album", "lookup")
        ),
    ),
)

DESK_CLIENTS = Table(
    "desk_clients",
    "Client records taken at a workshop desk and not yet matched. They follow no rules.",
    (
        Field("id", ID, "Id of the record."),
        Field("firstname", TEXT, "Given name.", required=False),
        Field("lastname", TEXT, "Family name.", required=False),
        Field("email", TEXT, "Email in any form.", required=False),
        Field("phone", TEXT, "Phone in any form.", required=False),
        Field("car_id", ID, "The car brought in.", required=False),
        Field("created_at", TIMESTAMP, "When the record was taken.", required=False),
    ),
    key=("id",),
)

# Data tables in load order: every parent is in an earlier tier than its children.
DEPENDENCY_TIERS = (
    (CARS, DEALERS, CLIENTS, LOOKUPS),
    (PROFILES, CARS_DEALERS, SALES, CAR_LINKS, MEDIA, ALBUMS),
    (ALBUM_ENTRIES,),
)
DATA_TABLES = {table.name: table for tier in DEPENDENCY_TIERS for table in tier}
LANDED_TABLES = DATA_TABLES | {
    table.name: table for table in (WRITE_REQUESTS, LINKED_REQUESTS, DESK_CLIENTS)
}
