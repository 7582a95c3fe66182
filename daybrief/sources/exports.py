"""Parse raw lines from the standby collector into typed records.

Each line is assigned the first ``status`` that applies:

- ``malformed``: the line cannot be parsed as a record;
- ``header``: the header row of a tab-separated file;
- ``bad_id``: an ID is neither null nor a 64-bit integer;
- ``bad_time``: the timestamp is missing, incorrectly formatted or invalid;
- ``ok``.

The typed fields are null unless the status is ``ok``. Values are never trimmed or repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.fields import parse_id, parse_time

FEED_FIELDS = ("user_id", "post_id", "action", "time")
MESSAGE_FIELDS = ("user_id", "time", "receiver_id")

_NULL_FIELD = "\\N"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a single JSON object, adding a status and the feed fields.

    IDs may be quoted or unquoted integers. An action that is not a JSON string becomes null.
    """
    # Spark's parser ignores anything after the first value. Wrap the line as "[line, hash]" with
    # its hash as a sentinel: if the second element is that hash, there was no trailing content.
    sentinel = F.xxhash64("line").cast("string")
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_object = F.col("line").rlike(r"\A[ \t\r\n]*\{") & (
        _extract_json_text("sealed", "$[1]") == sentinel
    )
    parsed_df = lines.withColumn("sealed", wrapped_json).withColumns(
        {
            name: F.try_variant_get("sealed", f"$[0].{name}", "variant")
            for name in FEED_FIELDS
        }
    )
    string_cols = {
        "user_id": _extract_json_id_text("user_id"),
        "post_id": _extract_json_id_text("post_id"),
        "action": F.when(
            F.schema_of_variant("action") == "STRING", _extract_json_text("action")
        ),
        "time": _extract_json_text("time"),
    }
    line_status = F.when(is_object, None).otherwise("malformed")
    return _validate_fields(
        parsed_df.withColumns(string_cols), line_status, FEED_FIELDS
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines, adding a status and the message fields. ``\\N`` denotes null."""
    split_df = lines.withColumn(
        "parts", F.split(F.regexp_replace("line", r"\r\z", ""), "\t")
    )
    parts = F.col("parts")
    string_cols = {
        name: F.nullif(F.get(parts, position), F.lit(_NULL_FIELD))
        for position, name in enumerate(MESSAGE_FIELDS)
    }
    line_status = F.when(
        parts.isNull() | (F.size(parts) != len(MESSAGE_FIELDS)), "malformed"
    ).when(parts == F.lit(list(MESSAGE_FIELDS)), "header")
    return _validate_fields(
        split_df.withColumns(string_cols), line_status, MESSAGE_FIELDS
    )


def _extract_json_text(variant: str, path: str = "$") -> Column:
    return F.try_variant_get(variant, path, "string")


def _extract_json_id_text(variant: str) -> Column:
    """Extract an ID as a string. Decimals yield their type name so ``7.0`` is not read as ``7``."""
    data_type = F.schema_of_variant(variant)
    return F.when(data_type.startswith("DECIMAL"), data_type).otherwise(
        _extract_json_text(variant)
    )


def _validate_fields(
    df: DataFrame, line_status: Column, fields: tuple[str, ...]
) -> DataFrame:
    """Parse and validate string ``fields``. ``line_status`` flags malformed and header lines."""
    id_fields = [name for name in fields if name.endswith("_id")]
    typed_cols = {name: F.col(name) for name in fields}
    typed_cols |= {name: parse_id(F.col(name)) for name in id_fields} | {
        "time": parse_time(F.col("time"))
    }
    has_bad_id = " OR ".join(
        f"({name} IS NOT NULL AND typed.{name} IS NULL)" for name in id_fields
    )
    field_status = F.when(F.expr(has_bad_id), "bad_id").when(
        F.isnull("typed.time"), "bad_time"
    )
    return (
        df.withColumn(
            "typed",
            F.struct(*(column.alias(name) for name, column in typed_cols.items())),
        )
        .withColumn("status", F.coalesce(line_status, field_status, F.lit("ok")))
        .selectExpr(
            "line_id",
            "file_name",
            "line",
            "status",
            *(f"if(status = 'ok', typed.{name}, NULL) AS {name}" for name in fields),
        )
    )
