"""Read and write three CSV dialects, all UTF-8, comma-separated and mapped to a schema by position.

*Plain* CSV is for exchange with other tools: it quotes only where needed and writes both nulls
and empty strings as empty fields. *Quoted* CSV is for database bulk loaders and quotes all strings
to distinguish them from nulls. *Lossless* CSV is for internal staging and preserves every value.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.schemas import STRING
from storeferry.sources.files import Folder

LF = "\n"
CRLF = "\r\n"

# Quoted line breaks make plain CSV unsplittable, so limit the file size instead.
MAX_FILE_BYTES = 32 << 20
_SHORT_RECORD_BYTES = 256
_SIZE_CLASS_RATIO = 256

_FILE_PATH_COLUMN = "_metadata.file_path"
_PEEK_BYTES = 64 << 10

_STRICT_READ_OPTIONS = {
    "escape": '"',
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
}

_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\\N",
    "lineSep": LF,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Lossless CSV percent-encodes these characters so that no string is read as null or spans lines.
_ESCAPES = (("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))


class LineEndingCheck:
    """Optimistically assumes plain CSV has no CRLF endings and validates that after the read.

    A CRLF leaves a trailing CR on the last field, so only files with such a field are rescanned.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._seen: Observation | None = None

    def is_likely(self, df: DataFrame) -> bool:
        """Return whether the leading bytes of the first non-empty file contain no CR."""
        for uri in sorted(df.inputFiles()):
            folder, _, name = unquote(uri).rpartition("/")
            if head := Folder(self._spark, folder).read_start(name, _PEEK_BYTES):
                return b"\r" not in head
        return False

    def watch(self, df: DataFrame) -> DataFrame:
        self._seen = Observation()
        candidate_file = F.when(
            F.col(df.columns[-1]).endswith("\r"), F.col(_FILE_PATH_COLUMN)
        )
        df = df.withColumn("_suspect", candidate_file)
        return df.observe(self._seen, F.collect_set("_suspect").alias("files")).drop(
            "_suspect"
        )

    def was_wrong(self) -> bool:
        """Return whether CRLF endings were found. Call only after writing the observed rows."""
        if not (candidate_files := self._seen and self._seen.get["files"]):
            return False
        crlf_by_file = _detect_crlf_endings(
            self._spark, self._path, F.col(_FILE_PATH_COLUMN).isin(candidate_files)
        )
        return any(crlf_by_file.get(name, True) for name in candidate_files)


def write_plain_csv(df: DataFrame, path: str, line_ending: str = CRLF) -> None:
    """Write headerless plain CSV to a new folder.

    Records are formatted manually because Spark's CSV writer cannot be configured to leave
    empty strings unquoted and line breaks unchanged.
    """
    fields = [_format_plain_field(f.name, f.dataType == STRING) for f in df.schema]
    _write_records(df, fields, path, line_ending)


def write_quoted_csv(df: DataFrame, path: str, null_value: str) -> None:
    """Write quoted CSV to a new folder, representing nulls as an unquoted ``null_value``."""
    values = (
        (
            _quote_field(F.col(f.name))
            if f.dataType == STRING
            else F.col(f.name).cast("string")
        )
        for f in df.schema
    )
    _write_records(
        df, [F.coalesce(value, F.lit(null_value)) for value in values], path, LF
    )


def read_plain_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    line_ending_check: LineEndingCheck | None = None,
) -> DataFrame:
    """Read plain CSV, skipping the first record of every file if ``header`` is set.

    Records may end in LF or CRLF, and quoted line breaks of either kind are preserved. Empty
    fields are read as null. A wrong field count or an unparsable value fails the read.

    If the last column is a string, the files are first scanned to detect their line endings.
    A ``line_ending_check`` may avoid that scan, but the caller must then check ``was_wrong``.
    """
    *leading_fields, last_field = schema

    def read_csv(read_schema: StructType, line_ending: str) -> DataFrame:
        reader = spark.read.schema(read_schema).options(**_STRICT_READ_OPTIONS)
        return reader.csv(path, header=header, lineSep=line_ending, multiLine=True)

    # Splitting CRLF records on LF leaves a trailing CR on an unquoted last field.
    df = read_csv(StructType(leading_fields).add(last_field.name, STRING), LF)
    value = F.nullif(F.regexp_replace(last_field.name, r"\r\z", ""), F.lit(""))
    if last_field.dataType != STRING:
        options = {name: str(setting) for name, setting in _STRICT_READ_OPTIONS.items()}
        parsed = F.from_csv(
            _quote_field(value), f"value {last_field.dataType.simpleString()}", options
        )
        return df.withColumn(last_field.name, parsed["value"])

    if line_ending_check and line_ending_check.is_likely(df):
        return line_ending_check.watch(df)
    file_path = F.col(_FILE_PATH_COLUMN)
    crlf_by_file = _detect_crlf_endings(spark, path, F.lit(True))
    value = F.when(
        file_path.isin(list(crlf_by_file)), F.col(last_field.name)
    ).otherwise(value)
    if not (crlf_files := [name for name, is_crlf in crlf_by_file.items() if is_crlf]):
        return df.withColumn(last_field.name, value)
    remaining_df = df.where(~file_path.isin(crlf_files)).withColumn(
        last_field.name, value
    )
    return remaining_df.union(read_csv(schema, CRLF).where(file_path.isin(crlf_files)))


def read_plain_records(
    spark: SparkSession, path: str, line_ending: str = CRLF
) -> DataFrame:
    """Read ``write_plain_csv`` output as raw ``record`` strings, without their line endings."""
    record_pattern = rf'((?:[^"\r\n]++|"[^"]*+")*+){line_ending}'
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        F.explode(F.regexp_extract_all("value", F.lit(record_pattern))).alias("record")
    )


def write_lossless_csv(df: DataFrame, path: str) -> None:
    """Write lossless CSV to a new folder. Each record is one line, so the files are splittable."""
    writer = _replace_in_string_columns(df, _ESCAPES).write.options(
        **_LOSSLESS_CSV_OPTIONS
    )
    writer.csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lossless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .options(**(_STRICT_READ_OPTIONS | _LOSSLESS_CSV_OPTIONS))
        .csv(path)
    )
    return _replace_in_string_columns(
        df, [(code, character) for character, code in reversed(_ESCAPES)]
    )


def _detect_crlf_endings(
    spark: SparkSession, path: str, file_filter: Column
) -> dict[str, bool]:
    """For files with a quoted last field ending in CR, return whether a CRLF follows that field."""
    lines_df = spark.read.text(path, lineSep=LF).where(
        file_filter & F.col("value").contains('\r"')
    )
    quoted_cr_df = lines_df.where(F.col("value").rlike(r'\r"\r?\z'))
    return dict(
        quoted_cr_df.select(_FILE_PATH_COLUMN, F.col("value").endswith("\r"))
        .distinct()
        .collect()
    )


def _write_records(
    df: DataFrame, fields: list[Column], path: str, line_ending: str
) -> None:
    """Write records by size class to bound file size, as Spark limits files by record count."""
    records_df = df.select(F.concat_ws(",", *fields).alias("record"))
    record_size = F.octet_length("record") + len(line_ending)
    lower_bound, upper_bound = 0, _SHORT_RECORD_BYTES
    while True:
        observation = Observation()
        observed_df = records_df.observe(
            observation, F.max(record_size).alias("longest")
        )
        writer = observed_df.where(
            record_size.between(lower_bound + 1, upper_bound)
        ).write
        writer = writer.option(
            "maxRecordsPerFile", max(1, MAX_FILE_BYTES // upper_bound)
        )
        writer.mode("append" if lower_bound else "error").text(
            path, lineSep=line_ending
        )
        if (max_record_size := observation.get["longest"] or 0) <= upper_bound:
            return
        lower_bound = upper_bound
        upper_bound = min(max_record_size, upper_bound * _SIZE_CLASS_RATIO)


def _format_plain_field(name: str, is_string: bool) -> Column:
    value = F.coalesce(F.col(name).cast("string"), F.lit(""))
    return (
        F.when(value.rlike('[,"\r\n]'), _quote_field(value)).otherwise(value)
        if is_string
        else value
    )


def _quote_field(text: Column) -> Column:
    quote = F.lit('"')
    return F.concat(quote, F.replace(text, quote, F.lit('""')), quote)


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_cols = {f.name: F.col(f.name) for f in df.schema if f.dataType == STRING}
    for old, new in replacements:
        string_cols = {
            name: F.replace(col, F.lit(old), F.lit(new))
            for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)
