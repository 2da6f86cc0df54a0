"""Column expressions; each takes and returns a ``Column`` and runs inside whole-stage codegen."""

from spillway.functions.columns import (
    acquisition_time,
    assemble_datetime,
    code_prefix,
    confidence_level,
    date_to_epoch,
    fold_text,
    grouped_int,
    lenient_int,
    monday_of,
    null_outside,
    parse_utc_timestamp,
    readable_day,
    recode,
    rounded_percent,
    split_hhmm,
    utc_date,
    utc_instant,
)

__all__ = [
    "acquisition_time", "assemble_datetime", "code_prefix", "confidence_level", "date_to_epoch",
    "fold_text", "grouped_int", "lenient_int", "monday_of", "null_outside", "parse_utc_timestamp",
    "readable_day", "recode", "rounded_percent", "split_hhmm", "utc_date", "utc_instant",
]
