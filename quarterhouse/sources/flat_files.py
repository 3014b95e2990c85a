"""Parsing of tab-separated files that each have their own header.

Spark's CSV reader applies one header to all files and does not number lines, so lines and fields are
split with column expressions. Lines end with LF, CRLF or CR. Blank lines (only spaces and tabs) are
skipped, and the first non-blank line is the header. Enclosing double quotes are stripped, but fields are not trimmed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    split,
    transform,
    when,
)

from quarterhouse.config import Settings
from quarterhouse.functions.paths import kind_of
from quarterhouse.functions.text import (
    empty_as_null,
    split_lines,
    storable_name,
    unquoted,
)
from quarterhouse.operators.columns import with_columns_evaluated_once
from quarterhouse.session import get_shuffle_partitions

# Flat file kinds, identified by file extension.
DATA = "AllData"
SERIES = "series"
SECTOR = "sector"
MEASURE = "measure"
FILE_KINDS = (DATA, SERIES, SECTOR, MEASURE)

_FIRST_NON_BLANK_LINE_PATTERN = r"\A(?:[ \t]*+[\r\n])*+([ \t]*+[^\r\n]++)"
_TYPICAL_LINE_BYTES = 64


def is_of_kind(*kinds: str) -> Column:
    """Check whether ``file_path`` refers to a flat file of one of the given kinds."""
    return kind_of("file_path").isin(*kinds)


def raw_header_names() -> Column:
    """Return the raw field names in ``header``, or an empty array if the file has no header."""
    return coalesce(transform(split("header", "\t"), unquoted), array())


def normalised_header_names() -> Column:
    """Return the fields of ``header`` as sanitized, lowercase column names."""
    return transform(raw_header_names(), lambda name: lower(storable_name(name)))


def field_count(line_column: str) -> Column:
    """Count the fields in a line, including empty ones."""
    return array_size(split(line_column, "\t"))


def position_of(name: str) -> Column:
    """Return the first index of a sanitized, lowercase name in a file's header, for :meth:`FlatFiles.records`."""
    return array_position("header_names", name) - 1


def position_if_present(position: int) -> Column:
    """Return ``position`` if the file's header has enough fields, else null, for :meth:`FlatFiles.records`."""
    return when(field_count("header") > position, position)


def as_single_split(files_df: DataFrame) -> DataFrame:
    """Mark each whole file as a single split."""
    return files_df.withColumns({"start": lit(0), "skipped_lines": lit(0)})


@dataclass(frozen=True)
class FlatFiles:
    """A set of flat files. Header-dependent values are computed per file, not per line.

    ``pieces`` has one row per split: one for a small file, several for a large one. A split's ``content`` repeats
    the file up to the end of the ``header``, then resumes after ``skipped_lines`` lines. ``start`` orders the
    splits within a file and is 0 for the first.
    """

    pieces: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> "FlatFiles":
        """Select the flat files from rows of ``file_path`` and ``content``. Extra columns pass through to the lines."""
        return cls.of_any_kind(files_df).of_kind(*FILE_KINDS)

    @classmethod
    def of_any_kind(cls, files_df: DataFrame) -> "FlatFiles":
        """Like :meth:`of`, but without filtering by file kind."""
        return cls.of_pieces(
            as_single_split(files_df).withColumn("file_kind", kind_of("file_path"))
        )

    @classmethod
    def of_pieces(cls, splits_df: DataFrame) -> "FlatFiles":
        """Build from splits with ``file_path``, ``file_kind``, ``start``, ``skipped_lines`` and ``content``."""
        return cls(
            splits_df.withColumn(
                "header",
                empty_as_null(
                    regexp_extract("content", _FIRST_NON_BLANK_LINE_PATTERN, 1)
                ),
            )
        )

    def of_kind(self, *kinds: str) -> "FlatFiles":
        """Filter to files of the given kinds."""
        return self.where(col("file_kind").isin(*kinds))

    def where(self, condition: Column) -> "FlatFiles":
        """Filter the files by a condition."""
        return FlatFiles(self.pieces.where(condition))

    def with_columns(self, **columns: Column) -> "FlatFiles":
        """Add file-level columns."""
        return FlatFiles(self.pieces.withColumns(columns))

    def spread(self) -> "FlatFiles":
        """Split large files and repartition all splits across tasks. Expects whole files as input.

        This shuffles the file contents, so it is best applied after filtering.
        """
        spark = self.pieces.sparkSession
        lines = col("lines")
        header_line_no = col("header_place")
        split_bytes = Settings(spark).whole_file_bytes
        is_large = octet_length("content") > split_bytes
        lines_per_split = split_bytes // _TYPICAL_LINE_BYTES + 1

        def build_split(offset: Column) -> Column:
            data_lines = F.slice(lines, header_line_no + offset + 1, lines_per_split)
            return array_join(
                concat(F.slice(lines, 1, header_line_no), data_lines), "\n"
            )

        splits = transform(
            sequence(lit(0), array_size(lines) - 1, lit(lines_per_split)), build_split
        )
        contents = when(is_large, splits).otherwise(array("content"))
        splits_df = (
            self._with_lines(when(is_large, col("content")))
            .select(
                *self._file_columns(), posexplode(contents).alias("start", "content")
            )
            .withColumn("skipped_lines", col("start") * lines_per_split)
        )
        return FlatFiles(
            splits_df.repartition(get_shuffle_partitions(spark), "file_path", "start")
        )

    def with_large_ones_spread(self) -> "FlatFiles":
        """Like :meth:`spread`, but small files are not shuffled. The files are scanned twice."""
        is_large = (
            octet_length("content")
            > Settings(self.pieces.sparkSession).whole_file_bytes
        )
        return FlatFiles(
            self.where(~is_large).pieces.unionByName(
                self.where(is_large).spread().pieces
            )
        )

    def headers(self) -> DataFrame:
        """Return one row per file; ``header`` is null if the file has none."""
        return self.pieces.where(col("start") == 0).select(*self._file_columns())

    def lines(self) -> DataFrame:
        """Return one row per non-blank ``line`` after the header. ``line_no`` is its 1-based physical line number."""
        split_line_no = col("position") + 1
        line_no = (split_line_no + col("skipped_lines")).cast("int").alias("line_no")
        return (
            self._with_lines(col("content"))
            .select("*", posexplode_outer("lines").alias("position", "line"))
            .where(
                ~split_line_no.eqNullSafe(col("header_place"))
                & col("line").rlike(r"[^ \t]")
            )
            .select(*self._file_columns(), line_no, "line")
        )

    def records_by_name(self, names: Sequence[str]) -> DataFrame:
        """Parse lines into the named columns, mapping each to the first header field with that name."""
        return self.records({name: position_of(name.lower()) for name in names})

    def records_by_position(self, names: Sequence[str]) -> DataFrame:
        """Parse lines into the named columns by position. Fields beyond the header's width are null."""
        return self.records(
            {name: position_if_present(i) for i, name in enumerate(names)}
        )

    def records(self, positions: Mapping[str, Column]) -> DataFrame:
        """Parse lines into columns using 0-based, per-file field positions. Missing or empty fields are null."""
        files = self.with_columns(header_names=normalised_header_names())
        lines_df = files.with_columns(
            layout=array(*positions.values()).cast("array<int>")
        ).lines()
        fields = {
            name: unquoted(get("fields", col("layout")[i]))
            for i, name in enumerate(positions)
        }
        records_df = with_columns_evaluated_once(
            lines_df.withColumn("fields", split("line", "\t")), **fields
        )
        return records_df.withColumns(
            {name: empty_as_null(col(name)) for name in fields}
        )

    def _file_columns(self) -> list[str]:
        return self.pieces.drop("start", "skipped_lines", "content").columns

    def _with_lines(self, content: Column) -> DataFrame:
        """Add the content's ``lines`` to each split, with the header's 1-based position as ``header_place``."""
        lines_df = self.pieces.withColumn("lines", split_lines(content))
        return lines_df.withColumn(
            "header_place", array_position("lines", col("header")).cast("int")
        )
