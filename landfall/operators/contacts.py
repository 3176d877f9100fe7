"""Duplicate detection and coverage metrics for a contact table (`id`, `email`, `phone`, `country`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    nullif,
    regexp_replace,
)
from pyspark.sql.types import VariantType

from landfall.functions.conversions import folded
from landfall.functions.json_text import (
    number_or_null,
    string_or_null,
    extract_json_fields,
)
from landfall.operators.components import connected_components
from landfall.operators.rows import with_column_once
from landfall.operators.skew import SkewAwareLookup


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters from a phone number, returning null if no digits remain."""
    return nullif(regexp_replace(phone, "[^0-9]", ""), lit(""))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address and remove any ``+tag``."""
    return regexp_replace(folded(email), r"\A([^@+]*)\+[^@]*@", "$1@")


def find_duplicate_groups(contacts: DataFrame) -> DataFrame:
    """Group contacts transitively by shared phone or email, returning the group's minimum ID and size for each `id`.

    Contacts that share a match key are linked only to the one with the smallest ID. A switchboard number shared by
    a million people therefore produces a million edges rather than one per pair.
    """
    match_keys = array(
        concat(lit("phone:"), normalize_phone(col("phone"))),
        concat(lit("mail:"), normalize_email(col("email"))),
    )
    contact_keys = contacts.select("id", explode(match_keys).alias("key")).filter(
        col("key").isNotNull()
    )
    key_stats = contact_keys.groupBy("key").agg(
        F.min("id").alias("first"), count("*").alias("holders")
    )
    matches = SkewAwareLookup(
        key_stats.filter(col("holders") > 1), "key", "holders"
    ).attach(contact_keys, spread=col("id"))
    edges = matches.filter(col("id") != col("first")).select(
        col("first").alias("a"), col("id").alias("b")
    )

    members = connected_components(edges).withColumnRenamed("node", "id")
    group_stats = members.groupBy("component").agg(
        F.min("id").alias("group_id"),
        count("*").alias("group_size"),
        count("*").alias("members"),
    )
    contact_groups = SkewAwareLookup(group_stats, "component", "members").attach(
        members, spread=col("id")
    )
    return contacts.join(contact_groups, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def coverage_by_country(brokers: DataFrame, installations: DataFrame) -> DataFrame:
    """Return the broker count, installation document count and total capacity per normalized country.

    Both sources are unioned and aggregated once, which avoids a join and puts null countries in a single group.
    """
    fields = extract_json_fields(
        col("doc"), {"location.country": VariantType(), "capacity_kw": VariantType()}
    )
    plants = with_column_once(installations, "plant", fields).select(
        string_or_null(col("plant.location.country")).alias("country"),
        lit(False).alias("is_broker"),
        number_or_null(col("plant.capacity_kw")).alias("capacity_kw"),
    )
    combined = plants.unionByName(
        brokers.select("country", lit(True).alias("is_broker")),
        allowMissingColumns=True,
    )
    return combined.groupBy(folded(col("country")).alias("country")).agg(
        count_if("is_broker").alias("brokers"),
        count_if(~col("is_broker")).alias("installations"),
        F.sum("capacity_kw").alias("capacity_kw"),
    )
