r"""Read and write claims as TSV for bulk loaders: seven fields per line, no header, ``\N`` for null."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.files import Location
from claimgraph.functions.keys import too_long
from claimgraph.functions.parsing import with_pushdown_barrier
from claimgraph.schema import CLAIM_COLUMNS, CLAIM_TYPES, KEY_COLUMNS, MEASURE_COLUMNS

NULL_MARKER = r"\N"

# Characters escaped on export in addition to the backslash, using the SQL COPY text format. The last is
# the byte order mark, which readers would strip from the start of a file.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": r"\357\273\277"}
_OCTAL_BACKSLASH = r"\134"

_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?+[0-9]++\z",
    "double": r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z",
}


def write_tsv(claims_df: DataFrame, folder: str) -> None:
    r"""Export claims to ``folder``, overwriting any previous export. Fails if the folder contains anything else.

    Tabs and line endings are escaped rather than quoted, so each line is exactly one row and large files are
    splittable. A string equal to the null marker ``\N`` is exported as null.
    """
    Location(claims_df.sparkSession, folder).check_replaceable(
        "{part-*.txt,_temporary}"
    )
    fields = [
        _escape(F.col(name)) if name in KEY_COLUMNS else F.col(name).cast("string")
        for name in CLAIM_COLUMNS
    ]
    line = F.concat_ws(
        "\t", *(F.coalesce(field, F.lit(NULL_MARKER)) for field in fields)
    )
    claims_df.select(line).write.mode("overwrite").text(folder, lineSep="\n")


def read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a TSV export with the declared claims schema."""
    fields_df = _split_fields(spark.read.text(folder, lineSep="\n"), "value")
    return fields_df.select(
        *(_unescape(F.col(name)).alias(name) for name in KEY_COLUMNS),
        *(F.col(name).cast(CLAIM_TYPES[name]) for name in MEASURE_COLUMNS),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse unescaped ``line_text``, adding a ``status`` and the seven typed claims columns.

    The status is the first failed check among ``field_count``, ``too_long`` and ``bad_number``, or ``ok``. Only
    ``ok`` lines are populated. Numbers are validated strictly, as in a bulk loader: ``12.0`` is not a valid integer.
    """
    status = (
        F.when(F.size("_fields") != len(CLAIM_COLUMNS), "field_count")
        .when(too_long(), "too_long")
        .when(
            reduce(operator.or_, map(_is_invalid_number, MEASURE_COLUMNS)), "bad_number"
        )
        .otherwise("ok")
    )
    typed_cols = (
        F.when(F.col("status") == "ok", F.col(name).try_cast(sql_type)).alias(name)
        for name, sql_type in CLAIM_TYPES.items()
    )
    validated_df = _split_fields(lines_df, "line_text").withColumn(
        "status", with_pushdown_barrier(status)
    )
    return validated_df.select(*lines_df.columns, "status", *typed_cols)


def _split_fields(lines_df: DataFrame, text_col: str) -> DataFrame:
    fields = {
        name: F.nullif(F.get("_fields", i), F.lit(NULL_MARKER))
        for i, name in enumerate(CLAIM_COLUMNS)
    }
    return lines_df.withColumn(
        "_fields", with_pushdown_barrier(F.split(text_col, "\t"))
    ).withColumns(fields)


def _is_invalid_number(name: str) -> Column:
    text, sql_type = F.col(name), CLAIM_TYPES[name]
    is_finite = F.abs(text.try_cast(sql_type).cast("double")) < float("inf")
    return text.isNotNull() & ~(
        text.rlike(_NUMBER_PATTERNS[sql_type]) & F.coalesce(is_finite, F.lit(False))
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    return F.when(text != NULL_MARKER, _replace_all(text, {"\\": "\\\\"} | _ESCAPES))


def _unescape(text: Column) -> Column:
    # Use an octal placeholder for escaped backslashes so they cannot form an escape sequence with the next character.
    replacements = (
        {"\\\\": _OCTAL_BACKSLASH}
        | {new: old for old, new in _ESCAPES.items()}
        | {_OCTAL_BACKSLASH: "\\"}
    )
    return F.when(text.contains("\\"), _replace_all(text, replacements)).otherwise(text)
