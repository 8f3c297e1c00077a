"""Landed API responses: reading them and parsing their bodies.

A response body is a JSON object whose ``observations`` key holds an array
of records, each with a ``date`` and a ``value``; other header fields are
ignored. Bodies are read against the declared schema ``BODY_SCHEMA`` in one
pass. Its two fields are kept as VARIANT so that a JSON ``null`` stays
distinct from an absent key and a typed value (a number, a boolean) from
text; the verdict rules depend on both distinctions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Declared schema of a response body: the fields read, everything else skipped.
# Record fields stay VARIANT so a JSON null, an absent key and a typed value
# remain distinguishable.
BODY_SCHEMA = T.StructType([
    T.StructField("count", T.VariantType()),
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("date", T.VariantType()),
        T.StructField("value", T.VariantType()),
    ]))),
])

# A body is read as the only element of an array, so text after it makes the whole invalid. ``parse_bodies`` counts that
# array, since a body could close it and open another.
_WRAPPED_SCHEMA = T.StructType([
    T.StructField("bodies", T.ArrayType(BODY_SCHEMA)),
    T.StructField(CORRUPT, T.StringType()),
])
_STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}

# Declared schema of one parsed observation record.
RECORD_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value_kind", T.StringType()),
])

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("panel_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The payload table (Parquet) with its declared column types."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields])


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw responses landed as one file each under ``root/series_id=<id>/``.

    Every file becomes one payload row whose body is the whole file text;
    files landed this way were answered with status 200. ``payload_id`` is a
    stable hash of the file path, so a rescan yields the same ids.
    """
    files = (spark.read.option("wholetext", "true").text(root)
             .select(F.col("value").alias("body"), "series_id",
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at")))
    return files.select(
        F.xxhash64("path").alias("payload_id"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("long").alias("panel_id"),
        F.col("series_id").cast("string"),
        "fetched_at",
        F.lit(200).alias("status"),
        "body",
    )


def _value_kind(t: Column) -> Column:
    return (F.when(t.isNull() | (t == "VOID"), F.lit("missing"))
            .when(t == "STRING", F.lit("text"))
            .when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
            .otherwise(F.lit("other")))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


# Kind of a JSON value by the first character of its JSON text; anything else is a number.
_KIND_BY_FIRST_CHAR = {'"': "text", "n": "missing", "t": "other", "f": "other", "{": "other", "[": "other"}


def _fast_kind(v: Column) -> Column:
    """Kind of a scalar VARIANT with one cheap rendering (no schema inference)."""
    return F.when(v.isNull(), F.lit("missing")).otherwise(
        F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in _KIND_BY_FIRST_CHAR.items() for x in kv]),
                                F.substring(F.to_json(v), 1, 1)), F.lit("number")))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions run exactly once per row.

    Catalyst inlines a projected expression into every later reference, and
    references inside conditional branches are not shared, so an expensive
    array built per row would be rebuilt for each use. Passing the values
    through a one-element generator keeps them computed once.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def _typed_record(r: Column, i: Column) -> Column:
    """A record that parsed against the declared struct: an object by construction."""
    return F.struct(
        i.cast("int").alias("pos"),
        F.lit(True).alias("is_object"),
        _text(r["date"]).alias("date_text"),
        _text(r["value"]).alias("value_text"),
        _fast_kind(r["value"]).alias("value_kind"),
    )


def _variant_record(e: Column, i: Column) -> Column:
    """A record of a body the declared schema rejected (for example a non-object record)."""
    return F.struct(
        i.cast("int").alias("pos"),
        F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.try_variant_get(e, "$.date", "string").alias("date_text"),
        F.try_variant_get(e, "$.value", "string").alias("value_text"),
        _value_kind(F.schema_of_variant(F.try_variant_get(e, "$.value", "variant"))).alias("value_kind"),
    )


def parse_bodies(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed view of each body.

    Added columns: ``json_valid`` (the body is JSON at all), ``declared_count``
    (the top-level ``count`` when it is a JSON integer) and ``records``, the
    observation records as an array of ``RECORD_SCHEMA`` structs in payload
    order, NULL when the body is not an object with an observations array.

    Bodies are parsed once against ``BODY_SCHEMA``. Only bodies that schema
    rejects (truncated JSON, a non-object record, an observations value that
    is not an array) are parsed a second time, as VARIANT, to tell those
    cases apart.
    """
    parsed = F.from_json(F.concat(F.lit('{"bodies":['), F.col(body), F.lit("]}")), _WRAPPED_SCHEMA, _STRICT_JSON)
    df = (payloads.withColumn("_wrapped", parsed)
          .withColumn("_parsed", F.try_element_at("_wrapped.bodies", F.lit(1))))
    single = F.coalesce(F.json_array_length(F.concat(F.lit("[["), F.col(body), F.lit("]]"))) == 1, F.lit(False))
    df = df.withColumn("_single", single)
    typed = (F.col("_single") & F.col(f"_wrapped.{CORRUPT}").isNull()
             & F.coalesce(F.size("_wrapped.bodies") == 1, F.lit(False)))
    several = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    loose = F.when(F.col("_single") & (F.size(F.try_variant_get(several, "$", "array<variant>")) == 1),
                   F.try_variant_get(several, "$[0]", "variant"))
    json_valid = F.col(body).isNotNull() & (typed | loose.isNotNull())
    loose_obs = F.when(F.schema_of_variant(loose).startswith("OBJECT"),
                       F.try_variant_get(loose, "$.observations", "array<variant>"))
    records = (F.when(F.col(body).isNull(), F.lit(None))
               .when(typed, F.transform(F.col("_parsed.observations"), _typed_record))
               .otherwise(F.transform(loose_obs, _variant_record)))
    count = F.col("_parsed.count")
    declared = F.when(typed & F.schema_of_variant(count).isin(*_INTEGER_TYPES),
                      F.try_variant_get(count, "$", "bigint"))
    return evaluate_once(df, json_valid=json_valid, declared_count=declared, records=records).drop("_parsed", "_wrapped", "_single")
