"""Raw rate service responses, stored as one file per response.

Each file holds the unmodified body. Its name encodes the request metadata and may end in any tag and extension:

    2024-01-27_2024-01-28T060000.25_200.json        requested for January 27, fetched on the 28th at 06:00, status 200
    2024-01-27_2024-01-28T055900_none_try1.json     a timeout, with an empty file

Subfolders are read recursively. Files whose names start with a dot or an underscore are ignored as incomplete.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    translate,
)

from fiberbooks.functions.text import as_text

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FILE_NAME_PATTERN = rf"/({_DATE_PATTERN})_({_DATE_PATTERN}T[0-9]{{2}})([0-9]{{2}})([0-9]{{2}}(?:\.[0-9]{{1,6}})?)_(-?[0-9]+|none)(?:[_.][^/]*)?\z"


def response_file_name(tag: Column) -> Column:
    """Build the file name for a response row. The tag disambiguates responses fetched at the same time."""
    fetched_at = translate(as_text("fetched_at"), " :", "T")
    status = coalesce(as_text("http_status"), lit("none"))
    return concat(
        concat_ws("_", as_text("requested_for"), fetched_at, status, tag), lit(".json")
    )


def read_response_files(
    spark: SparkSession,
    folder: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the responses for an inclusive date range, and the `path` of each file whose name cannot be parsed.

    The date filter is applied to file names during listing, so no other file is opened. An empty file gives a null
    `payload`; since Spark skips empty files when scanning, the payloads are left-joined to the file listing.
    """

    def is_in_date_range(path: Column) -> Column:
        day = _parse_file_name(path)["requested_for"]
        return _has_valid_file_name(path) & day.between(
            start_date or day, end_date or day
        )

    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    paths = split(lit("\n".join(files.inputFiles())), "\n")
    listing = spark.range(1).select(explode(array_remove(paths, "")).alias("path"))
    path = col("path")
    scan_path = col("_metadata.file_path")
    payloads = files.filter(is_in_date_range(scan_path)).select(
        _normalise_path(scan_path), nullif("value", lit("")).alias("payload")
    )
    responses = listing.filter(is_in_date_range(path)).select(
        _normalise_path(path),
        *(c.alias(name) for name, c in _parse_file_name(path).items()),
    )
    return responses.join(payloads, "file", "left").drop("file"), listing.filter(
        ~_has_valid_file_name(path)
    )


def _parse_file_name(path: Column) -> dict[str, Column]:
    day, *timestamp_parts, status = (
        regexp_extract(path, _FILE_NAME_PATTERN, group) for group in range(1, 6)
    )
    return {
        "requested_for": day.try_cast("date"),
        "fetched_at": concat_ws(":", *timestamp_parts).try_cast("timestamp_ntz"),
        "http_status": status.try_cast("int"),
    }


def _has_valid_file_name(path: Column) -> Column:
    fields = _parse_file_name(path)
    return fields["requested_for"].isNotNull() & fields["fetched_at"].isNotNull()


def _normalise_path(path: Column) -> Column:
    """Collapse the slashes after the URI scheme, since their number differs between file listings and scans."""
    return regexp_replace(path, ":/+", ":/").alias("file")
