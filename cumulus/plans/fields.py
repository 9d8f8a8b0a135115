"""Every field of the stored payloads as rows, without a list of known fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions import payload as pl
from cumulus.plans.silver import LINEAGE, deduplicate, parsed, with_event_time
from cumulus.sources.tables import stage

TS = "source_observation_ts"


def payload_field_values(raw: DataFrame) -> DataFrame:
    """One row per string, number or boolean in the payload of each observation that silver keeps.

    ``path`` leads to the value from '$': '.name' for a member, '[0]' for an element.  The
    value is in the column of its JSON type.  JSON nulls and empty objects or arrays give no row; of
    repeated members the last one counts.  Payloads are taken apart level by level within Spark's
    own expressions, and only nested values go on to the next level.
    """
    p = F.col(pl.PARSED)
    typed = pl.typed_columns(p)
    copies = with_event_time(parsed(raw)).select(pl.checked(p, typed["city_id"]).alias("city_id"), typed[TS].alias(TS), *LINEAGE, "payload")
    level = deduplicate(copies).select("city_id", TS, F.lit("$").alias("path"), F.parse_json("payload").alias("inside"))
    found = []
    while not found or not level.isEmpty():
        level = stage(_members(level), "fields")
        found.append(level.where("inside is null").drop("inside"))
        level = level.where("inside is not null").select("city_id", TS, "path", "inside")
    return reduce(DataFrame.union, found)


def _members(level: DataFrame) -> DataFrame:
    """Members and elements of the variants ``inside``: a value by its type, or the variant again if it is nested."""
    members = level.lateralJoin(level.sparkSession.tvf.variant_explode(F.col("inside").outer()))
    step = F.when(F.col("key").isNotNull(), F.concat(F.lit("."), "key")).otherwise(F.concat(F.lit("["), F.col("pos").cast("string"), F.lit("]")))
    value, kind = F.col("value"), F.schema_of_variant("value")
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    text, boolean = kind == "STRING", kind == "BOOLEAN"
    return members.where(kind != "VOID").select(
        "city_id",
        TS,
        F.concat("path", step).alias("path"),
        F.when(text, value.cast("string")).alias("text_value"),
        F.when(~(nested | text | boolean), value.cast("double")).alias("number_value"),
        F.when(boolean, value.cast("boolean")).alias("boolean_value"),
        F.when(nested, value).alias("inside"),
    )
