"""Entity resolution for client records.

Records are never compared pairwise. Each produces a few match keys from an identifier and a name
variant, and records with equal keys are linked, so a phone number shared by an entire company costs
no more to process than any other.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    overlay,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.names import normalize_name
from forecourt.operators.components import connected_groups, with_singleton_groups
from forecourt.operators.frames import prepare_skew_join, union_all
from forecourt.plans.matching.contacts import usable_email, usable_phone
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Source, get_client_ids, open_tables

# Minimum number of records for a spelling to count as a known name, however small the table.
_MIN_NAME_FREQUENCY = 3


def match_duplicate_clients(
    spark: SparkSession,
    source: Source,
    min_letters: int = 4,
    name_share: float = 0.0002,
) -> DataFrame:
    """Assign each client record a ``person_id``, the lowest ID among that person's records.

    Two records match if they share an identifier (phone, email or car) and their names agree after
    normalizing script, accents, case and swapped fields. One shared identifier is enough, which
    allows for changed contact details. Records that share only a name are not matched.

    Names of at least ``min_letters`` may contain one typo, except in the last letter (Petrov vs.
    Petrova). Relatives' names can also differ by one edit (Maria vs. Marta), so a given name found
    in at least ``name_share`` of all records is assumed correct. A rarer name is treated as a typo
    of one such common name, or of another rare name if the records share a second identifier.
    """
    tables = open_tables(spark, source)
    car_links = tables["car_links"].select("client_id", "car_id")
    groups = _resolve_people(
        tables["client_records"], car_links, min_letters, name_share
    )
    return with_singleton_groups(groups, get_client_ids(tables)).toDF(
        "client_id", "person_id", "record_count"
    )


def match_desk_clients(
    spark: SparkSession,
    source: Source,
    min_letters: int = 4,
    name_share: float = 0.0002,
) -> DataFrame:
    """Match workshop desk records to existing clients and to each other.

    Uses the same rules as ``match_duplicate_clients``. For each desk record, ``client_id`` is the
    person's lowest client ID (null for a new client) and ``first_desk_id`` is their lowest desk
    record ID.
    """
    tables = open_tables(spark, source)
    # The tables have independent ID sequences, so map them to even and odd IDs to avoid collisions.
    clients = tables["client_records"].withColumn("id", 2 * col("id"))
    desk_clients = tables["desk_clients"].withColumn("id", 2 * col("id") + 1)
    client_links = tables["car_links"].select(2 * col("client_id"), "car_id")
    car_links = client_links.union(desk_clients.select("id", "car_id"))
    groups = _resolve_people(
        union_all([clients, desk_clients]), car_links, min_letters, name_share
    )

    source_id = shiftright("member", 1)
    is_desk_record = col("member") % 2 != 0
    people = groups.groupBy("group_id").agg(
        F.min(when(~is_desk_record, source_id)).alias("client_id"),
        F.min(when(is_desk_record, source_id)).alias("first"),
    )
    matched_df = groups.join(prepare_skew_join(people), "group_id")
    return (
        desk_clients.select(col("id").alias("member"))
        .join(matched_df, "member", "left")
        .select(source_id, "client_id", coalesce("first", source_id))
        .toDF("desk_id", "client_id", "first_desk_id")
    )


def _resolve_people(
    records: DataFrame, car_links: DataFrame, min_letters: int, name_share: float
) -> DataFrame:
    """Return connected components of matching records, given (record ID, car ID) ``car_links``."""
    names = _normalize_names(
        records, max(_MIN_NAME_FREQUENCY, name_share * records.count())
    )
    candidates = materialize(
        _shared_identifiers(records, car_links).join(names, "member")
    )

    unordered_name_key = xxhash64("trace", sort_array(array("given", "family")))
    family_variant_key = xxhash64("trace", "given", "form", lit("family"))
    match_key_dfs = [
        candidates.select("member", "trace", unordered_name_key),
        _with_deletion_variants(candidates, "family", min_letters).select(
            "member", "trace", family_variant_key
        ),
        _given_name_corrections(candidates, min_letters).select(
            explode(array("member", "meant")),
            lit("correction"),
            col("member").alias("key"),
        ),
    ]
    return connected_groups(
        union_all(df.toDF("member", "trace", "key") for df in match_key_dfs)
    )


def _normalize_names(records: DataFrame, min_frequency: float) -> DataFrame:
    """Return the normalized given and family names for each ``member`` that has both.

    ``uses`` is the given name's frequency, and ``enough`` is true if it reaches ``min_frequency``.
    First and last names are swapped when each value usually appears in the other field.
    """
    names = materialize(
        records.select(
            col("id"), normalize_name("firstname"), normalize_name("lastname")
        ).toDF("member", "first", "last")
    ).filter("first != '' AND last != ''")
    name_counts = materialize(
        names.unpivot([], ["first", "last"], "field", "name")
        .groupBy("name")
        .agg(expr("count_if(field = 'first') AS uses"), count("*").alias("all_uses"))
    )
    for field in ("first", "last"):
        counts = name_counts.select(
            col("name").alias(field), struct("*").alias(f"in_{field}")
        )
        names = names.join(counts, field)
    is_swapped = (
        "2 * in_first.uses < in_first.all_uses AND 2 * in_last.uses > in_last.all_uses"
    )
    return names.selectExpr(
        "member",
        f"IF({is_swapped}, last, first) AS given",
        f"IF({is_swapped}, first, last) AS family",
        f"IF({is_swapped}, in_last.uses, in_first.uses) AS uses",
    ).withColumn("enough", col("uses") >= min_frequency)


def _shared_identifiers(records: DataFrame, car_links: DataFrame) -> DataFrame:
    """Return each ``member``'s shared phone, email and cars. ``is_contact`` is false for cars."""
    normalized_phone = concat(lit("+"), regexp_replace("phone", "[^0-9]", ""))
    contact = explode(array(usable_email(), usable_phone(normalized_phone)))
    car_ids = car_links.toDF("id", "car").select(
        "id", col("car").cast("string"), lit(False)
    )
    combined_df = records.select("id", contact, lit(True)).union(car_ids)
    identifiers = materialize(
        combined_df.toDF("member", "trace", "is_contact").dropna().distinct()
    )
    shared_df = identifiers.groupBy("trace").count().filter("count > 1")
    return identifiers.join(prepare_skew_join(shared_df), "trace", "left_semi")


def _with_deletion_variants(
    candidates: DataFrame, name_col: str, min_letters: int
) -> DataFrame:
    """Explode ``name_col`` into one row per deletion variant, hashed into ``form``.

    The variants are the name itself and each single-letter deletion except the last letter.
    Names that differ by one deletion, substitution or transposition share a variant.
    """

    def delete_char_at(pos: Column) -> Column:
        return when(pos > 0, overlay(name_col, lit(""), pos, 1)).otherwise(
            col(name_col)
        )

    max_pos = when(length(name_col) >= min_letters, length(name_col) - 1).otherwise(0)
    exploded_df = candidates.withColumn("place", explode(sequence(lit(0), max_pos)))
    return exploded_df.withColumn("form", xxhash64(delete_char_at(col("place"))))


def _given_name_corrections(candidates: DataFrame, min_letters: int) -> DataFrame:
    """Map each ``member`` with a rare given name to ``meant``, the record with its likely spelling.

    Selecting a single record prevents a typo close to two relatives' names from merging them.
    """
    contacts = candidates.filter("is_contact").selectExpr(
        "member", "trace AS second_trace"
    )
    identifier_pairs = candidates.join(contacts, "member").filter(
        "trace != second_trace"
    )
    keyed_df = _with_deletion_variants(
        union_all([candidates, identifier_pairs]), "given", min_letters
    ).select(
        xxhash64("trace", "second_trace", "family", "form").alias("key"),
        isnotnull("second_trace").alias("twice"),
        struct("uses", "member", "given", "enough").alias("own"),
    )
    most_frequent_names = keyed_df.groupBy("key").agg(F.max("own").alias("best"))
    return (
        keyed_df.filter("NOT own.enough")
        .join(prepare_skew_join(most_frequent_names), "key")
        .filter("best.given != own.given AND (best.enough OR twice)")
        .groupBy(col("own.member").alias("member"))
        .agg(F.max("best")["member"].alias("meant"))
    )
