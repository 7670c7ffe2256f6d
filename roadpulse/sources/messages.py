"""Typed records from raw topic messages (JSON).

Three ingest rules, one per topic:

* **Behaviour events** are parsed strictly (no single quotes, no ``NaN``
  tokens, only the four known fields).  Messages that break a rule are not
  fatal: :func:`split_behavior` returns the accepted rows and the rejected
  messages, with their original text, as two DataFrames.
* **Car readings** must all parse: one malformed message, or one field
  outside the car record, fails the whole run before any row is written.
* **Clicks** must all be UTF-8 JSON objects; unknown fields are ignored.

Numbers are read as text and cast, so a number sent as quoted digits is
that number, and a numeric user id becomes its decimal text.  A missing
numeric field is 0 and a missing flag false; missing text is null.
Everything is a column expression evaluated by ``from_json``; no row leaves
the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

BEHAVIOR_FIELDS = ("userId", "productId", "timestamp", "eventType")
CLICK_FIELDS = ("userId", "productId", "eventTime")
CAR_BASIC_FIELDS = ("carId", "timestamp", "latitude", "longitude", "speed", "fuelLevel",
                    "engineTemperature", "status", "heading")
CAR_EXTENDED_FIELDS = ("engineRpm", "acceleration", "brakeEngaged", "batteryLevel", "alerts")
CAR_FIELDS = CAR_BASIC_FIELDS + CAR_EXTENDED_FIELDS


def _text_schema(fields: Sequence[str], arrays: Sequence[str] = ()) -> str:
    cols = [f"`{f}` {'array<string>' if f in arrays else 'string'}" for f in fields]
    return ", ".join([*cols, "_corrupt_record string"])


def _parse(value: Column, fields: Sequence[str], arrays: Sequence[str] = ()) -> Column:
    return F.from_json(value, _text_schema(fields, arrays), STRICT_JSON)


def _only_fields(value: Column, fields: Sequence[str]) -> Column:
    """True when ``value`` is a JSON object whose keys are all in ``fields``."""
    keys = F.json_object_keys(value)
    allowed = F.array(*[F.lit(f) for f in fields])
    return keys.isNotNull() & (F.size(F.array_except(keys, allowed)) == 0)


def _one_value(value: Column) -> Column:
    """True when ``value`` is one JSON value with nothing behind it.  The JSON
    functions stop at the end of the first value, so the text is put into an
    object in front of a closing field, which then must be found.  Further
    fields would fit in there too; in a list they would not, nor would a list
    with further values have one."""
    closed = F.concat(F.lit('{"message":'), value, F.lit(',"_end_of_message_":1}'))
    found = F.from_json(closed, "message string, _end_of_message_ int", {"allowUnquotedFieldNames": "false", "allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(found["message"].isNotNull() & found["_end_of_message_"].isNotNull() & alone, F.lit(False))


def _is_object(parsed: Column, value: Column) -> Column:
    return (_one_value(value) & value.isNotNull() & parsed.isNotNull() & parsed["_corrupt_record"].isNull()
            & F.json_object_keys(value).isNotNull())


def _long(text: Column) -> Column:
    """Integer from JSON text (``"12"``, ``12`` or ``12.0``), else null."""
    return F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))


def _long_or_zero(text: Column) -> Column:
    return F.coalesce(_long(text), F.lit(0).cast("long"))


def _bad_number(text: Column, cast_to: str) -> Column:
    return text.isNotNull() & text.try_cast(cast_to).isNull()


# ------------------------------------------------------------------ behaviour

def parse_behavior(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_ok`` and the typed fields ``user_id, product_id, ts_ms,
    event_type`` to behaviour messages."""
    v = F.col(value)
    j = _parse(v, BEHAVIOR_FIELDS)
    parsed = messages.withColumn("_j", j)
    ok = (_is_object(F.col("_j"), v) & _only_fields(v, BEHAVIOR_FIELDS)
          & ~_bad_number(F.col("_j.timestamp"), "double"))
    return parsed.select(
        *messages.columns,
        F.coalesce(ok, F.lit(False)).alias("_ok"),
        F.col("_j.userId").alias("user_id"),
        F.col("_j.productId").alias("product_id"),
        _long_or_zero(F.col("_j.timestamp")).alias("ts_ms"),
        F.col("_j.eventType").alias("event_type"),
    )


def split_behavior(messages: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: typed events of the messages that parse, and
    the messages that do not, with their original columns."""
    parsed = parse_behavior(messages, value)
    accepted = parsed.where("_ok").drop("_ok", value)
    rejected = parsed.where(~F.col("_ok")).select(*messages.columns)
    return accepted, rejected


# ------------------------------------------------------------------ cars

def _fail_unless(ok: Column, message: str) -> Column:
    """A filter condition that raises (failing the run) when ``ok`` is false."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message)))


def parse_cars(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed car readings; the run fails on any malformed message or unknown field.

    Output columns: the message columns except ``value``, then ``car_id,
    ts_ms, latitude, longitude, speed, fuel_level, engine_temperature,
    status, heading, engine_rpm, acceleration, brake_engaged,
    battery_level, alerts``."""
    v = F.col(value)
    parsed = messages.withColumn("_j", _parse(v, CAR_FIELDS, arrays=("alerts",)))
    doubles = ["latitude", "longitude", "speed", "fuelLevel", "engineTemperature", "heading",
               "acceleration", "batteryLevel"]
    bad_numbers = F.lit(False)
    for f in [*doubles, "timestamp", "engineRpm"]:
        bad_numbers = bad_numbers | _bad_number(F.col(f"_j.{f}"), "double")
    bad_flag = (F.col("_j.brakeEngaged").isNotNull()
                & F.col("_j.brakeEngaged").try_cast("boolean").isNull())
    ok = (_is_object(F.col("_j"), v) & _only_fields(v, CAR_FIELDS)
          & ~bad_numbers & ~bad_flag)
    checked = parsed.where(_fail_unless(F.coalesce(ok, F.lit(False)),
                                        "car message is not a valid car record"))

    def dbl(f: str) -> Column:
        return F.coalesce(F.col(f"_j.{f}").try_cast("double"), F.lit(0.0))

    return checked.select(
        *[c for c in messages.columns if c != value],
        F.col("_j.carId").alias("car_id"),
        _long_or_zero(F.col("_j.timestamp")).alias("ts_ms"),
        dbl("latitude").alias("latitude"),
        dbl("longitude").alias("longitude"),
        dbl("speed").alias("speed"),
        dbl("fuelLevel").alias("fuel_level"),
        dbl("engineTemperature").alias("engine_temperature"),
        F.col("_j.status").alias("status"),
        dbl("heading").alias("heading"),
        _long_or_zero(F.col("_j.engineRpm")).cast("int").alias("engine_rpm"),
        dbl("acceleration").alias("acceleration"),
        F.coalesce(F.col("_j.brakeEngaged").try_cast("boolean"), F.lit(False)).alias("brake_engaged"),
        dbl("batteryLevel").alias("battery_level"),
        F.col("_j.alerts").alias("alerts"),
    )


# ------------------------------------------------------------------ clicks

def parse_clicks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Typed clicks from UTF-8 JSON bytes; unknown fields are ignored and the
    run fails on a value that is not a UTF-8 JSON object.

    Output columns: the message columns except ``value``, then ``user_id,
    product_id, event_time_ms``."""
    raw = F.col(value)
    text = F.when(F.is_valid_utf8(raw), raw.cast("string"))
    parsed = messages.withColumn("_t", text).withColumn("_j", _parse(F.col("_t"), CLICK_FIELDS))
    ok = (_is_object(F.col("_j"), F.col("_t"))
          & ~_bad_number(F.col("_j.eventTime"), "double"))
    checked = parsed.where(_fail_unless(F.coalesce(ok, F.lit(False)),
                                        "click message is not a UTF-8 JSON object"))
    return checked.select(
        *[c for c in messages.columns if c != value],
        F.col("_j.userId").alias("user_id"),
        F.col("_j.productId").alias("product_id"),
        _long_or_zero(F.col("_j.eventTime")).alias("event_time_ms"),
    )
