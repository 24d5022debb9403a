"""Month of a repository's last update, read from its metadata JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nblens.functions.json_kind import document_kind
from nblens.functions.notebook_json import ends_like_object, only_value

# YYYY-MM-DDTHH:MM:SSZ; year of four digits, other fields of one or two; T and Z in either case.
UPDATED_AT = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]$"


def updated_at_value(content: Column) -> Column:
    """The ``updated_at`` field as VARIANT: SQL NULL when absent, variant null when JSON null."""
    return only_value(content, "struct<updated_at: variant>")["updated_at"]


def month_of_timestamp_text(text: Column) -> Column:
    """'yyyy-MM' of a 'YYYY-MM-DDTHH:MM:SSZ' string naming a real date and time, else NULL.

    The month is taken as written; no time-zone conversion happens, so the
    result does not depend on the session time zone.
    """
    parts = [F.regexp_extract(text, UPDATED_AT, g).try_cast("int") for g in range(1, 7)]
    year, month, day, hour, minute, second = parts
    real = (F.try_make_timestamp_ntz(year, month, day, hour, minute, second).isNotNull()
            & (hour <= 23) & (minute <= 59) & (second <= 59))
    return F.when(text.rlike(UPDATED_AT) & real & (year >= 1), F.format_string("%04d-%02d", year, month))


def repo_month(content: Column) -> Column:
    """Month of last update from a metadata document; NULL for unreadable or unusable dates."""
    value = updated_at_value(content)
    text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    # A struct parse already gives NULL for truncated or non-object text; only
    # trailing text after a complete object needs the extra test.
    return F.when(ends_like_object(content), month_of_timestamp_text(text))


def undated_reason(content: Column) -> Column:
    """Why a metadata document gives no month: unreadable, no_field or bad_format (NULL if dated)."""
    value = updated_at_value(content)
    text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    kind = document_kind(content)
    return (F.when(kind != "object", F.lit("unreadable"))
            .when(value.isNull() | F.is_variant_null(value), F.lit("no_field"))
            .when(month_of_timestamp_text(text).isNull(), F.lit("bad_format")))
