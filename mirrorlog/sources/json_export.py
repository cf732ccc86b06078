"""Read and validate a change feed exported as JSON Lines files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lower,
)

from mirrorlog.functions.columns import quote, quote_all
from mirrorlog.functions.envelope import (
    AFTER_UPDATE,
    DELETE,
    LSN,
    MASK,
    OPERATION,
    SEQVAL,
    source_name,
)
from mirrorlog.functions.json_fields import (
    NAMES,
    TOKENS,
    object_fields,
    parse_tagged,
    get_field_token,
    token_type,
    token_value,
    strip_tag,
)
from mirrorlog.functions.positions import POSITION_PATTERN
from mirrorlog.operators.skew import repartition_small_input

LINE = "line_text"
REASON = "reason"

_ENVELOPE_TYPES = {LSN: "string", SEQVAL: "string", OPERATION: "bigint"}


@dataclass(frozen=True)
class ExportSchema:
    """Payload field names and column types for an exported record.

    `key` fields are required. `values` may be missing or null, but a type mismatch makes the line invalid.
    `extras` are outside the data contract: they are parsed if their type matches and are null otherwise.
    """

    key: Mapping[str, str]
    values: Mapping[str, str]
    extras: Mapping[str, str] = field(default_factory=dict)

    @property
    def declared_names(self) -> list[str]:
        return [*map(source_name, [*_ENVELOPE_TYPES, MASK]), *self.key, *self.values]


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in `input_dir` as one row per line, with a `file_name` column."""
    return _with_file_name(spark.read.text(input_dir, lineSep="\n"))


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Streaming version of `read_lines` that reads about `batch_bytes` of new files per micro-batch."""
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )
    return _with_file_name(reader.text(input_dir, lineSep="\n"))


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_name AS file_name", f"value AS {LINE}")


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    # Catalyst inlines a projected expression into every filter that references it. It cannot inline generator
    # output, so exploding ensures that an expensive `expr` is evaluated only once per row.
    return df.withColumn(name, explode_outer(array(expr)))


def _with_json_fields(lines_df: DataFrame) -> DataFrame:
    parsed_df = _with_column_evaluated_once(
        repartition_small_input(lines_df), "__parsed", parse_tagged(LINE)
    )
    return parsed_df.withColumns(object_fields("__parsed")).drop("__parsed")


def parse_lines(lines_df: DataFrame, schema: ExportSchema) -> DataFrame:
    """Add typed payload and CDC envelope columns, plus a rejection `reason` that is null only for valid lines.

    The reason is the first failed check, in order: 'blank', 'bad_json' (not a single JSON object), 'bad_position',
    'bad_operation', 'bad_key' and 'bad_type'. Malformed input never raises an error.
    """
    types = {**schema.key, **schema.values, **schema.extras, **_ENVELOPE_TYPES}
    token_cols = {name: f"__token{index}" for index, name in enumerate(types)}
    tokens = {
        token_cols[name]: get_field_token(
            source_name(name) if name in _ENVELOPE_TYPES else name
        )
        for name in types
    }
    values = {
        name: token_value(token_cols[name], column_type)
        for name, column_type in types.items()
    }
    typed_df = _with_json_fields(lines_df).withColumns(tokens).withColumns(values)
    lsn_regex = rf"r'\A{POSITION_PATTERN}\z'"
    type_mismatches = [
        f"({quote(name)} IS NULL AND {token_cols[name]} IS NOT NULL)"
        for name in schema.values
    ]
    reason = F.expr(f"""
        CASE WHEN coalesce(trim({LINE}), '') = '' THEN 'blank'
             WHEN {NAMES} IS NULL THEN 'bad_json'
             WHEN ({LSN} RLIKE {lsn_regex} AND {SEQVAL} RLIKE {lsn_regex}) IS NOT TRUE THEN 'bad_position'
             WHEN ({OPERATION} BETWEEN {DELETE} AND {AFTER_UPDATE}) IS NOT TRUE THEN 'bad_operation'
             WHEN {" OR ".join(f"{name} IS NULL" for name in quote_all(schema.key))} THEN 'bad_key'
             WHEN {" OR ".join(type_mismatches) or "false"} THEN 'bad_type'
        END""")
    return (
        _with_column_evaluated_once(typed_df, REASON, reason)
        .withColumns({LSN: lower(LSN), SEQVAL: lower(SEQVAL)})
        .drop(NAMES, TOKENS, *token_cols.values())
    )


def get_valid_changes(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnull(REASON)).drop(REASON)


def get_invalid_lines(parsed_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return `lineage_cols`, the rejection reason and the raw text of each invalid line."""
    return parsed_df.filter(isnotnull(REASON)).select(*lineage_cols, REASON, LINE)


def profile_json_fields(
    lines_df: DataFrame, schema: ExportSchema, landed_at_col: str
) -> DataFrame:
    """Return the line count and the first and last arrival times for each field name and JSON type.

    Includes invalid lines as long as they parse as a single JSON object. For duplicate keys, the last value is used.
    """
    return (
        _with_json_fields(lines_df)
        .selectExpr("*", f"posexplode({NAMES}) AS (place, name)")
        .filter(f"array_position({NAMES}, name) = place + 1")
        .withColumn("token", get(TOKENS, "place"))
        .groupBy(
            strip_tag("name").alias("field_name"),
            token_type("token").alias("json_type"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min(landed_at_col).alias("first_landed"),
            F.max(landed_at_col).alias("last_landed"),
        )
        .withColumn("is_declared", col("field_name").isin(schema.declared_names))
    )
