"""Validate flat file headers and lines against the versioned expected schemas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_position,
    array_size,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from quarterhouse.functions.http import is_html_page
from quarterhouse.functions.paths import folder_of
from quarterhouse.functions.text import storable_name, unquoted
from quarterhouse.operators.skew import fits_broadcast
from quarterhouse.sinks.warehouse import TableSpec
from quarterhouse.sources.flat_files import (
    FILE_KINDS,
    FlatFiles,
    normalised_header_names,
    field_count,
    raw_header_names,
)

ACCEPTED, QUARANTINED = "ACCEPTED", "QUARANTINED"
EXTRA_COLUMNS = TableSpec(
    "bronze_extra_columns",
    "Fields of landed files under columns that no schema expects.",
)

_TWO_NON_BLANK_LINES_PATTERN = r"\A[ \t\r\n]*+[^\r\n]++[ \t\r\n]++(?!\z)"


class UnknownSchemaError(ValueError):
    """Raised in strict mode when a landed file's header matches no known schema version."""


def get_latest_schema_columns(expected_columns: DataFrame) -> DataFrame:
    """Return the expected columns of the latest schema version for each file kind."""
    latest_version = F.max("schema_version").over(Window.partitionBy("file_kind"))
    return (
        expected_columns.withColumn("newest", latest_version)
        .where(col("schema_version") == col("newest"))
        .drop("newest")
    )


def drift_status(missing_count_column: str) -> Column:
    """Return UNEXPECTED if the ``expected`` column is null, MISSING if the missing count is positive, otherwise OK."""
    return (
        when(col("expected").isNull(), "UNEXPECTED")
        .when(col(missing_count_column) > 0, "MISSING")
        .otherwise("OK")
    )


def header_names(files: FlatFiles) -> DataFrame:
    """Return one row per header field with its sanitized name, flagging case-insensitive collisions within a file."""
    fields = files.headers().select(
        "file_path", posexplode(raw_header_names()).alias("position", "raw_name")
    )
    names = fields.select(
        "file_path",
        (col("position") + 1).alias("column_no"),
        "raw_name",
        storable_name(col("raw_name")).alias("storable_name"),
    )
    name_window = Window.partitionBy("file_path", lower("storable_name"))
    return names.withColumn("collides", count("*").over(name_window) > 1)


def find_ragged_lines(files: FlatFiles) -> DataFrame:
    """Return the lines whose field count differs from the header's."""
    lines = (
        files.with_columns(expected_fields=field_count("header"))
        .with_large_ones_spread()
        .lines()
    )
    expected_count = col("expected_fields")
    actual_count = field_count("line")
    return lines.where(actual_count != expected_count).select(
        "file_path",
        "line_no",
        expected_count,
        actual_count.alias("found_fields"),
        when(actual_count < expected_count, "SHORT").otherwise("LONG").alias("fault"),
        col("line").alias("line_text"),
    )


def find_missing_file_kinds(landed_files: DataFrame) -> DataFrame:
    """Return each folder and file kind that has no file with data rows, with its least severe ``finding``.

    Every folder that contains a file is checked, even if none of its files is one of the four kinds.
    """
    files = FlatFiles.of_any_kind(landed_files)
    content = col("content")
    failure_conditions = {
        "EMPTY": col("header").isNull(),
        "ERROR_PAGE": is_html_page(content),
        "HEADER_ONLY": ~content.rlike(_TWO_NON_BLANK_LINES_PATTERN),
    }
    # Score each file by the position of its first failure in the list above; higher is better.
    quality_score = array_position(
        array(*failure_conditions.values(), lit(True)), True
    ).cast("int")
    max_scores = [
        zeroifnull(F.max(when(col("file_kind") == kind, quality_score))).alias(kind)
        for kind in FILE_KINDS
    ]
    folder_scores = files.pieces.groupBy(folder_of("file_path").alias("folder")).agg(
        *max_scores
    )
    finding = get(lit(["ABSENT", *failure_conditions]), "merit").alias("finding")
    return (
        folder_scores.unpivot("folder", list(FILE_KINDS), "file_kind", "merit")
        .select("folder", "file_kind", finding)
        .dropna()
    )


def detect_header_drift(files: FlatFiles, expected_columns: DataFrame) -> DataFrame:
    """Count the files with and without each column per file kind, and flag drift from the latest schema version."""
    headers = files.headers()
    names = headers.select(
        "file_kind",
        explode(array_distinct(normalised_header_names())).alias("column_name"),
    )
    observed_columns = names.groupBy("file_kind", "column_name").agg(
        count("*").alias("files_with")
    )
    latest_columns = get_latest_schema_columns(expected_columns).where(
        col("file_kind").isin(*FILE_KINDS)
    )
    latest_columns = latest_columns.select(
        "file_kind",
        lower("column_name").alias("column_name"),
        lit(True).alias("expected"),
    )
    # Safe to broadcast: at most four rows, one per file kind.
    files_per_kind = headers.groupBy("file_kind").agg(count("*").alias("files"))
    return (
        observed_columns.join(
            latest_columns.distinct(), ["file_kind", "column_name"], "full"
        )
        .join(broadcast(files_per_kind), "file_kind", "left")
        .fillna(0, ["files", "files_with"])
        .withColumn("files_without", col("files") - col("files_with"))
        .withColumn("status", drift_status("files_without"))
        .select("file_kind", "column_name", "files_with", "files_without", "status")
    )


def validate_headers(files: FlatFiles, expected_columns: DataFrame) -> FlatFiles:
    """Validate each file's header, adding ``matched_version``, ``verdict`` and ``missing_required`` columns."""
    names = col("names")
    matched_version = col("matched_version")
    matching_versions = F.filter("versions", lambda version: version.names == names)
    missing_required = array_sort(array_except(array_max("versions").required, names))
    return FlatFiles(
        _with_schema_versions(files.pieces, expected_columns)
        .withColumn("names", normalised_header_names())
        .withColumn("matched_version", array_max(matching_versions.schema_version))
        .withColumn(
            "verdict", when(matched_version.isNull(), QUARANTINED).otherwise(ACCEPTED)
        )
        .withColumn("missing_required", concat_ws(",", missing_required))
        .drop("names", "versions")
    )


def extract_extra_fields(files: FlatFiles, expected_columns: DataFrame) -> DataFrame:
    """Return the non-empty values of columns that are not in any schema version for their file kind."""
    known_names = coalesce(flatten("versions.names"), array())
    columns = transform(
        raw_header_names(),
        lambda name, i: struct(
            (i + 1).alias("column_no"), storable_name(name).alias("column_name")
        ),
    )
    extra_columns = F.filter(
        columns, lambda column: ~array_contains(known_names, lower(column.column_name))
    )
    annotated_files = FlatFiles(
        _with_schema_versions(files.pieces, expected_columns)
    ).with_columns(extras=extra_columns)
    lines = (
        annotated_files.where(array_size("extras") > 0)
        .spread()
        .lines()
        .withColumn("fields", split("line", "\t"))
    )
    return (
        lines.select("file_path", "line_no", "fields", inline("extras"))
        .withColumn("field_value", unquoted(try_element_at("fields", "column_no")))
        .where(col("field_value") != "")
        .drop("fields")
    )


def _with_schema_versions(files: DataFrame, expected_columns: DataFrame) -> DataFrame:
    """Add the schema ``versions`` for each file's kind: version number, ordered column names and required columns."""
    column = struct("column_no", lower("column_name").alias("column_name"))
    versions = (
        expected_columns.where(col("file_kind").isin(*FILE_KINDS))
        .groupBy("file_kind", "schema_version")
        .agg(
            array_sort(collect_set(column)).column_name.alias("names"),
            collect_set(when(col("required"), lower("column_name"))).alias("required"),
        )
    )
    versions_by_kind = versions.groupBy("file_kind").agg(
        collect_list(struct("schema_version", "names", "required")).alias("versions")
    )
    # The aggregated versions are no larger than expected_columns, whose size is cheaper to check.
    versions_by_kind = (
        broadcast(versions_by_kind)
        if fits_broadcast(expected_columns)
        else versions_by_kind
    )
    return files.join(versions_by_kind, "file_kind", "left")
