"""JSON payloads and records as column expressions.

API responses are JSON arrays of objects. They are parsed once into lists of fields, whose
VARIANT values keep every nested value and explicit null, and classified without leaving
the JVM. Records stay JSON object text between stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.schemas import BRONZE_READ_SCHEMA

# Reasons a fetched response is rejected, in the order they are tested.
NO_RESPONSE = "no_response"
BAD_STATUS = "bad_status"
NOT_JSON = "not_json"
NOT_ARRAY = "not_array"
NON_OBJECT_ELEMENT = "non_object_element"
OK = "ok"

STAMP_FIELD = "_ingestion_time"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_last_of_repeated_names(spark: SparkSession) -> None:
    """Let this session read JSON objects that repeat a name, which JSON allows, as most parsers do:
    the last value counts. Unless told so, Spark takes such objects for invalid. Frames are read
    later than they are built, so the setting stays on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _whole(text: Column, value_type: str | StructType, end: str, marked: Callable[[Column, Column], Column]) -> Column:
    """Parse text in one go as [value, end mark]; NULL when it isn't one JSON value of that type.

    Spark's parser stops after the first value and ignores what follows. So the text is put
    into an array before a mark that is made of the text's own hash, which no text holds: the value
    is the whole text if the array has just these two elements. `end` is the mark's JSON with %s
    for the hash, and `marked` tells whether an element is the mark of a hash.
    """
    mark = F.xxhash64(text).cast("string")
    array_type = f"array<{value_type if isinstance(value_type, str) else value_type.simpleString()}>"
    parsed = F.from_json(F.concat(F.lit("["), text, F.format_string("," + end + "]", mark)), array_type, {"allowSingleQuotes": "false"})
    # the array's one element is bound to a name, so that the text is parsed once
    return F.transform(F.array(parsed), lambda x: F.when((F.size(x) == 2) & marked(x[1], mark), x))[0]


def is_json(text: Column | str) -> Column:
    """True when the whole text is one JSON value and nothing follows it; never NULL."""
    return _whole(_col(text), "string", '"%s"', lambda end, mark: end == mark).isNotNull()


def starts_with(text: Column | str, bracket: str) -> Column:
    """True when the first character that is not white space is the given bracket."""
    return F.regexp_like(_col(text), F.lit(r"^[ \t\r\n]*\%s" % bracket))


def parse_variant(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text as a whole is not valid JSON."""
    return F.when(is_json(text), F.try_parse_json(_col(text)))


def json_records(text: Column | str) -> Column:
    """The elements of JSON array text, each as a map of its fields (VARIANTs) and NULL for null;
    NULL for any other text and for an array that holds a value of another kind. An array may be
    larger than a single VARIANT. Of fields with the same name the last is kept."""
    records = _whole(_col(text), "array<map<string,variant>>", '[{"%s":0}]', lambda end, mark: F.array_contains(F.map_keys(end[0]), mark))[0]
    return F.transform(records, _last_of_equal_names)


def json_fields(text: Column | str) -> Column:
    """The top-level fields of JSON object text as a map of VARIANTs; NULL for any other text. Of
    fields with the same name the last is kept."""
    return _last_of_equal_names(_whole(_col(text), "map<string,variant>", '{"%s":0}', lambda end, mark: F.array_contains(F.map_keys(end), mark))[0])


def _last_of_equal_names(fields: Column) -> Column:
    names, later = F.map_keys(fields), lambda n: F.slice(F.map_keys(fields), n + 2, F.size(fields))
    once = F.filter(F.map_entries(fields), lambda field, n: ~F.array_contains(later(n), field["key"]))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), F.map_from_entries(once)).otherwise(fields)


def variant_kind(v: Column | str) -> Column:
    """Top-level JSON kind of a VARIANT: OBJECT, ARRAY, STRING, BIGINT, VOID (null), ..."""
    return F.regexp_extract(F.schema_of_variant(_col(v)), r"^([A-Z_]+)", 1)


def payload_reason(status: Column | str, body: Column | str, records: Column | str) -> Column:
    """Why a fetched response is rejected, or 'ok': the first failing check wins. `records`
    are those of the body by json_records(); only a body without any is looked at again."""
    st, b, records = _col(status), _col(body), _col(records)
    return (
        F.when(st.isNull() | b.isNull(), F.lit(NO_RESPONSE))
        .when(st != F.lit(200), F.lit(BAD_STATUS))
        .when(F.forall(records, lambda r: r.isNotNull()), F.lit(OK))
        .when(records.isNotNull(), F.lit(NON_OBJECT_ELEMENT))
        .when(~is_json(b), F.lit(NOT_JSON))
        .when(~starts_with(b, "["), F.lit(NOT_ARRAY))
        .otherwise(F.lit(NON_OBJECT_ELEMENT))
    )


def record_text(fields: Column) -> Column:
    """A record, given as a map of its fields, as compact JSON object text; nested values and nulls
    are kept."""
    return F.to_json(fields)


def set_field(fields: Column, field: str, value_text: Column) -> Column:
    """A record, given as a map of its fields, as JSON text with a top-level string field set. An old
    value is replaced; every other field, nested value and explicit null is carried over."""
    kept = F.map_filter(fields, lambda k, _v: k != F.lit(field))
    new_value = F.parse_json(F.format_string('"%s"', value_text))
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(field), new_value)))


def line_fields(line: Column | str, schema: StructType = BRONZE_READ_SCHEMA) -> Column:
    """Read a bronze line with a fixed schema, the five known fields by default.

    Field names match exactly; a missing, null or mistyped value is NULL; a line that
    is not a JSON object gives NULL in every field.
    """
    marked = StructType([*schema.fields, StructField("__end", StringType())])
    fields = _whole(_col(line), marked, '{"__end":"%s"}', lambda end, mark: end["__end"] == mark)[0]
    # dropFields names its input once per field; bound to a name, the line is parsed once
    return F.transform(F.array(fields), lambda x: x.dropFields("__end"))[0]


def field_kind(v: Column, field: str) -> Column:
    """JSON kind of a top-level field of an object VARIANT; NULL when the field is absent."""
    return variant_kind(F.try_variant_get(v, f"$['{field}']", "variant"))


def is_int32(v: Column, field: str) -> Column:
    """True when a top-level field holds a JSON integer within the 32-bit range."""
    kind = field_kind(v, field)
    as_long = F.try_variant_get(v, f"$['{field}']", "bigint")
    return (
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        & as_long.between(F.lit(-(2**31)), F.lit(2**31 - 1))
    )
