"""Strictly validate incoming rating files line by line, so no malformed record goes undetected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import is_full_match
from reelrank.functions.times import from_epoch_seconds

HEADER = "userId,movieId,rating,timestamp"

# The regex that each field must match, in column order. Values may be wrapped in double quotes.
FIELD_PATTERNS = {
    "user_id": r"[0-9]{1,18}",
    "movie_id": r"[0-9]{1,18}",
    "rating": r"[0-9]{1,18}(?:\.[0-9]+)?",
    "timestamp": r"[0-9]{1,11}",
}

# The regex for each inferred type except "string", narrowest first.
TYPE_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"NaN|-?[0-9]+(?:\.[0-9]+)?"}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into rating columns and add a rejection ``reason`` to invalid lines.

    The reason is 'blank', 'field_count' or the first invalid field's name. Headers are skipped.
    """
    fields = F.col("_fields")
    reason = F.when(F.col("line_text") == "", "blank")
    reason = reason.when(F.size(fields) != len(FIELD_PATTERNS), "field_count")
    for index, (name, pattern) in enumerate(FIELD_PATTERNS.items()):
        reason = reason.when(
            ~is_full_match(F.get(fields, index), f'{pattern}|"{pattern}"'), name
        )

    def parse_field(index: int, data_type: str) -> Column:
        return F.btrim(F.get(fields, index), F.lit('"')).try_cast(data_type)

    parsed_columns = {
        "user_id": parse_field(0, "bigint"),
        "movie_id": parse_field(1, "bigint"),
        "rating": parse_field(2, "double"),
        "rated_time": from_epoch_seconds(parse_field(3, "bigint")),
        "reason": reason,
    }
    data_lines = lines.filter(F.col("line_text") != HEADER)
    return (
        data_lines.withColumn("_fields", F.split("line_text", ","))
        .withColumns(parsed_columns)
        .drop("_fields")
    )


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each field per file, and check it against the expected schema.

    Only four-field lines are considered and empty values are ignored. Every file yields four rows.
    """
    field_names = HEADER.split(",")
    type_names = [*TYPE_PATTERNS, "string"]
    unquoted_value = F.regexp_replace("value", r'(?s)\A"(.*)"\z', "$1")
    type_rank = F.when(unquoted_value == "", None)
    for index, pattern in enumerate(TYPE_PATTERNS.values()):
        type_rank = type_rank.when(is_full_match(unquoted_value, pattern), index)
    inferred_type = F.coalesce(
        F.get(F.lit(type_names), F.max("breadth")), F.lit("string")
    )
    is_compatible = (F.col("inferred_type") == "bigint") | (
        (F.col("inferred_type") == "double") & (F.col("field") == "rating")
    )
    fields = F.split("line_text", ",")
    is_data_line = (F.size(fields) == len(field_names)) & (F.col("line_text") != HEADER)
    values = F.when(is_data_line, fields).otherwise(
        F.array_repeat(F.lit(""), len(field_names))
    )
    return (
        lines.select("file_name", F.posexplode(values).alias("place", "value"))
        .withColumn("breadth", type_rank.otherwise(len(TYPE_PATTERNS)))
        .groupBy("file_name", F.get(F.lit(field_names), "place").alias("field"))
        .agg(F.count("breadth").alias("n_values"), inferred_type.alias("inferred_type"))
        .withColumn("fits", is_compatible)
    )
