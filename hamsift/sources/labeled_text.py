"""Read and write headerless text files with a tab-separated label and text on each line.

Lines are parsed individually with native expressions. Spark's CSV reader is unsuitable: it accepts
unclosed quotes, converts empty fields to nulls and cannot report why it dropped a line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.errors import MalformedLineError
from hamsift.functions.cleaning import trim_text
from hamsift.runtime import spread
from hamsift.sources.files import create_append_writer

LINE_SCHEMA = "raw_line string"
VALID_STATUS = "kept"

# A field ends at the next tab outside double quotes.
_FIELD = r'(?:[^"\t]++|"[^"]*+")*+'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IN_PARTITION_MASK = 2**33 - 1


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every physical line of the UTF-8 files under ``path`` as ``raw_line``."""
    return spread(spark.read.schema(LINE_SCHEMA).text(path))


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """Append a string column to ``path`` as text files that round-trip through ``read_lines``.

    Readers skip a byte order mark (BOM) at the start of a file, so an extra BOM is prepended if
    the first line begins with one.
    """
    line = F.col(column)
    is_first_line = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0
    )
    bom_prefix = F.when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    create_append_writer(df.select(F.concat(bom_prefix, line))).text(path)


def is_well_formed(line: Column) -> Column:
    """Return whether a line has balanced quotes and exactly two fields."""
    return F.when(line.contains('"'), line.rlike(rf"\A{_FIELD}\t{_FIELD}\z")).otherwise(
        _count_occurrences(line, "\t") == 1
    )


def get_line_status(line: Column) -> Column:
    """Return 'kept' for a well-formed line, otherwise the rejection reason."""
    return (
        F.when(is_well_formed(line), VALID_STATUS)
        .when(line == "", "blank")
        .when(_count_occurrences(line, '"') % 2 == 1, "unclosed_quote")
        .when(line.rlike(rf"\A{_FIELD}\z"), "one_field")
        .otherwise("extra_fields")
    )


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Keep rows with a well-formed ``raw_line`` and add the parsed ``label`` and ``sms_text``.

    Quoted fields have their outer quotes removed and their doubled quotes unescaped.
    Whitespace is not trimmed, and backslashes are treated literally.
    """
    line = F.col("raw_line")
    raw_label = F.col("label")
    return (
        lines.filter(is_well_formed(line))
        .withColumn("label", F.regexp_extract(line, rf"\A{_FIELD}", 0))
        .withColumn("sms_text", F.substr(line, F.length(raw_label) + 2))
        .withColumns({name: _unquote(F.col(name)) for name in ("label", "sms_text")})
    )


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows ``parse_labeled_lines`` drops, unchanged, with the reason in ``verdict``."""
    line = F.col("raw_line")
    return lines.filter(~is_well_formed(line)).withColumn(
        "verdict", get_line_status(line)
    )


def read_labeled_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read the well-formed lines under ``path`` as ``raw_line``, ``label`` and ``sms_text``."""
    return parse_labeled_lines(read_lines(spark, path))


def parse_strict_lines(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Split ``raw_line`` on every tab, ignoring trailing tabs and treating quotes literally.

    Adds ``n_fields``, ``accepted`` and, for two-field lines, the trimmed ``label`` and
    ``sms_text``. With ``fail_fast``, any other line raises before the caller can write anything.
    """
    fields = F.col("_fields")
    is_valid = F.size("_fields") == 2
    parsed = (
        lines.withColumn("_fields", F.split(F.rtrim("raw_line", F.lit("\t")), "\t"))
        .withColumns(
            {
                "n_fields": F.size(fields),
                "accepted": is_valid,
                "label": F.when(is_valid, trim_text(fields[0])),
                "sms_text": F.when(is_valid, trim_text(F.get(fields, 1))),
            }
        )
        .drop("_fields")
    )
    if fail_fast and (malformed_row := parsed.filter(~F.col("accepted")).first()):
        raise MalformedLineError(
            f"Expected a label and a text but found {malformed_row.n_fields} field(s) "
            f"in the line {malformed_row.raw_line!r}."
        )
    return parsed


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
