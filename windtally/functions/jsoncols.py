"""Binding JSON entry text to typed ``(city, time, distance)`` columns, and back.

Two rule sets exist.  The gateway binds *leniently*: unknown keys are
ignored and a missing city becomes null.  The processor decodes *strictly*:
any key other than ``city``, ``time`` and ``distance`` rejects the entry and
a missing city becomes the empty string.  Both accept numbers, whole-number
strings and null for ``time`` and ``distance`` (missing or null gives 0),
truncate fractions toward zero, and reject booleans, objects, arrays,
out-of-range numbers, repeated keys and anything that is not one JSON object.

Everything is built from Spark's variant functions (``try_parse_json``,
``schema_of_variant``, ``try_variant_get``), so binding runs in the JVM with
no Python and no hand-written parser.  Validity is decided before defaults
are filled in, so a bad value never turns into 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_KEYS = ("city", "time", "distance")

# Variant type names of JSON numbers; decimals appear as DECIMAL(p,s).
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_WHOLE_NUMBER_TEXT = r"^-?[0-9]+\z"

# Stands behind the text while it is parsed: the parser ignores what follows a complete
# value, so only a text that is one value leaves this marker in second place.
_END_OF_TEXT = "end-of-text"

REASON_NULL = "null value"
REASON_NOT_JSON = "not valid JSON or repeated key"
REASON_NOT_OBJECT = "not a JSON object"
REASON_UNKNOWN_KEY = "unknown field"
REASON_CITY = "city is not a string or null"
REASON_TIME = "time is not a whole number that fits 64 bits"
REASON_DISTANCE = "distance is not a whole number that fits 32 bits"


def _field_type(v: Column, key: str) -> Column:
    """Variant type name of ``key``'s value: null when missing, VOID for JSON null."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _number_ok(type_name: Column, text: Column, value: Column) -> Column:
    numeric = type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")
    whole_text = (type_name == "STRING") & text.rlike(_WHOLE_NUMBER_TEXT)
    return type_name.isNull() | (type_name == "VOID") | ((numeric | whole_text) & value.isNotNull())


def bind_entries(df: DataFrame, text: str, out: str, strict: bool, audit: bool = False) -> DataFrame:
    """Add ``out = struct(reason, city, time, distance)`` bound from column ``text``.

    ``reason`` is null for an accepted entry and otherwise says why it was
    rejected; the typed fields are null for rejected entries.  The text is
    parsed once, in its own projection, and the checks read the parsed value.

    With ``audit`` the struct also carries ``unknown_key`` and
    ``city_missing``: the only two facts on which the strict rules differ
    from the lenient ones, so one lenient binding tells both outcomes.
    """
    v = F.col(f"{out}_v")
    listed = F.col(f"{out}_l")
    whole = (F.try_variant_get(listed, "$[1]", "string") == _END_OF_TEXT) & F.try_variant_get(listed, "$[2]", "string").isNull()
    parsed = df.withColumn(
        f"{out}_l", F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END_OF_TEXT}"]')))
    ).withColumn(f"{out}_v", F.when(whole, F.try_variant_get(listed, "$[0]", "variant")))
    fields = parsed.withColumn(
        f"{out}_f",
        F.struct(
            F.schema_of_variant(v).alias("kind"),
            _field_type(v, "city").alias("city_type"),
            F.try_variant_get(v, "$.city", "string").alias("city"),
            _field_type(v, "time").alias("time_type"),
            F.try_variant_get(v, "$.time", "string").alias("time_text"),
            F.try_variant_get(v, "$.time", "bigint").alias("time"),
            _field_type(v, "distance").alias("distance_type"),
            F.try_variant_get(v, "$.distance", "string").alias("distance_text"),
            F.try_variant_get(v, "$.distance", "int").alias("distance"),
            (
                F.size(
                    F.array_except(
                        F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")),
                        F.array(*[F.lit(k) for k in ENTRY_KEYS]),
                    )
                ) > 0
                if strict or audit
                else F.lit(False)
            ).alias("unknown_key"),
        ),
    )

    def f(name: str) -> Column:
        return F.col(f"{out}_f.{name}")

    reason = (
        F.when(F.col(text).isNull(), F.lit(REASON_NULL))
        .when(v.isNull(), F.lit(REASON_NOT_JSON))
        .when(~f("kind").startswith("OBJECT<"), F.lit(REASON_NOT_OBJECT))
        .when(F.lit(strict) & f("unknown_key"), F.lit(REASON_UNKNOWN_KEY))
        .when(~(f("city_type").isNull() | f("city_type").isin("VOID", "STRING")), F.lit(REASON_CITY))
        .when(~_number_ok(f("time_type"), f("time_text"), f("time")), F.lit(REASON_TIME))
        .when(~_number_ok(f("distance_type"), f("distance_text"), f("distance")), F.lit(REASON_DISTANCE))
    )
    city = f("city")
    if strict:
        city = F.when(f("city_type").isNull(), F.lit("")).otherwise(city)
    reasoned = fields.withColumn(f"{out}_r", reason)
    accepted = F.col(f"{out}_r").isNull()
    fields_out = [
        F.col(f"{out}_r").alias("reason"),
        F.when(accepted, city).alias("city"),
        F.when(accepted, F.coalesce(f("time"), F.lit(0).cast("bigint"))).alias("time"),
        F.when(accepted, F.coalesce(f("distance"), F.lit(0))).alias("distance"),
    ]
    if audit:
        fields_out += [
            f("unknown_key").alias("unknown_key"),
            f("city_type").isNull().alias("city_missing"),
        ]
    bound = F.struct(*fields_out)
    return reasoned.withColumn(out, bound).drop(f"{out}_l", f"{out}_v", f"{out}_f", f"{out}_r")


def rows_where(df: DataFrame, keep: Column, *cols: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, projected to ``cols``.

    Written as a flat-map (explode of a zero- or one-element array) rather
    than a filter: a filter on bound fields would be pushed below the binding
    projections with the whole binding copied into the predicate, parsing
    every text several times.  A generator is not pushed through, so each
    text is parsed once.
    """
    picked = F.explode(F.when(keep, F.array(F.struct(*cols))).otherwise(F.array()))
    return df.select(picked.alias("_row")).select("_row.*")


def entry_json(city: str | Column, time: str | Column, distance: str | Column) -> Column:
    """Canonical entry text ``{"city":C,"time":T,"distance":D}``.

    Keys in that order, no spaces, a null city written as ``null``; only
    quotes, backslashes and control characters are escaped.
    """
    return F.to_json(
        F.struct(
            F.col(city).alias("city") if isinstance(city, str) else city.alias("city"),
            F.col(time).alias("time") if isinstance(time, str) else time.alias("time"),
            F.col(distance).alias("distance") if isinstance(distance, str) else distance.alias("distance"),
        ),
        {"ignoreNullFields": "false"},
    )
