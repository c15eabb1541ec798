"""Column-expression helpers. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

import re
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpwatch.schemas import REPORT_TIME_SUFFIX, REPORT_TIME_ZONE

# A numeric cell after trimming spaces: optional sign, digits with optional point and
# fraction, optional exponent. NaN, NA, n/a, decimal commas and empty text do not match.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Upload timestamp text: date, space or T, HH:mm, optional :ss and fraction, optional Z.
UPLOAD_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z?$"

# Audit log time text: date, space or T, HH:mm:ss, optional fraction, optional +00:00.
AUDIT_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?$"

# Request timestamps: ISO text with optional fraction and optional zone.
REQUEST_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"

_FULL_TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; NULL is the only missing marker downstream."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_blank(c: Column) -> Column:
    """Null, or only spaces/tabs."""
    return c.isNull() | (F.length(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")) == 0)


def is_numeric_text(c: Column) -> Column:
    return F.trim(c).rlike(NUMERIC_TEXT)


def numeric_text(c: Column) -> Column:
    """Parse a numeric cell; anything that is not a plain decimal/exponent number is NULL."""
    t = F.trim(c)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def _normalise_ts_text(t: Column) -> Column:
    t = F.regexp_replace(t, "T", " ")
    t = F.regexp_replace(t, r"(Z|\+00:00)$", "")
    # add seconds when only HH:mm is given
    return F.when(F.length(t) == 16, F.concat(t, F.lit(":00"))).otherwise(t)


# All parsing and rendering below is independent of the session time zone: text is read
# with an explicit UTC offset, and rendering corrects for the session zone.
_UTC_TS_FORMAT = _FULL_TS_FORMAT + "XXX"


def parse_upload_ts(c: Column) -> Column:
    """Upload timestamp text as a UTC instant, NULL when not in an accepted form or not a real time."""
    return F.when(c.rlike(UPLOAD_TS_TEXT), F.try_to_timestamp(F.concat(_normalise_ts_text(c), F.lit("+00:00")), F.lit(_UTC_TS_FORMAT)))


def parse_audit_ts(c: Column) -> Column:
    """Audit ``logged_at`` text as a UTC instant; NULL for other text such as 'NaT'."""
    return F.when(c.rlike(AUDIT_TS_TEXT), F.try_to_timestamp(F.concat(_normalise_ts_text(c), F.lit("+00:00")), F.lit(_UTC_TS_FORMAT)))


def parse_request_ts(c: Column) -> Column:
    """Request reading timestamp; text without a zone is UTC."""
    zoned = F.when(c.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(REQUEST_TS_TEXT), zoned.try_cast("timestamp"))


def utc_literal(text: str) -> Column:
    """A timestamp literal given as text; text without a zone is UTC."""
    text = str(text)
    if not re.search(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", text):
        text = text + "Z"
    return F.lit(text).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def render_in_zone(ts: Column, zone: str, pattern: str) -> Column:
    """Wall-clock text of an instant in ``zone`` (date_format renders in the session zone,
    so the instant is first moved by the difference of the two zones)."""
    return F.date_format(F.from_utc_timestamp(F.to_utc_timestamp(ts, F.current_timezone()), zone), pattern)


def format_report_time(ts: Column) -> Column:
    """Instant as 'yyyy-MM-dd HH:mm:ss IST' in the report time zone (seconds truncated)."""
    return F.concat(render_in_zone(ts, REPORT_TIME_ZONE, "yyyy-MM-dd HH:mm:ss"), F.lit(REPORT_TIME_SUFFIX))


def add_hours(ts: Column, hours: Column) -> Column:
    """Timestamp plus a fractional number of hours (microsecond precision)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.round(hours * F.lit(3_600_000_000.0)).cast("long"))


def exclusive_positions(n: Column, q: float) -> tuple[Column, Column]:
    """(j, frac) of the exclusive-method percentile (the 'exclusive' method of Python's
    statistics.quantiles): m = n + 1, pos = q*m, j = clamp(floor(pos), 1, n-1), frac = pos - j.
    Positions use exact integer arithmetic on q as a fraction, so no rounding leaks in."""
    ratio = Fraction(q).limit_denominator(10_000)
    num = F.lit(ratio.numerator).cast("long") * (n.cast("long") + 1)
    den = F.lit(ratio.denominator).cast("long")
    j = F.least(F.greatest(F.floor(num / den).cast("long"), F.lit(1).cast("long")), n.cast("long") - 1)
    frac = (num - j * den).cast("double") / den.cast("double")
    return j, frac


def exclusive_percentile(sorted_values: Column, q: float) -> Column:
    """Exclusive-method percentile of an ascending array, x_j + (x_{j+1} - x_j) * frac
    with 1-based x. NULL for fewer than two values."""
    n = F.size(sorted_values)
    j, frac = exclusive_positions(n, q)
    xj = F.element_at(sorted_values, j.cast("int"))
    xj1 = F.element_at(sorted_values, (j + 1).cast("int"))
    return F.when(n >= 2, xj + (xj1 - xj) * frac)


def psi_band(psi: Column) -> Column:
    """Drift band of a population stability index."""
    return F.when(psi >= 0.25, "significant").when(psi >= 0.10, "moderate").otherwise("none")


def band_code(status: Column) -> Column:
    return (
        F.when(status == "significant", 2)
        .when(status == "moderate", 1)
        .when(status == "none", 0)
        .otherwise(-1)
    )


def code_band(code: Column) -> Column:
    return (
        F.when(code == 2, "significant")
        .when(code == 1, "moderate")
        .when(code == 0, "none")
        .otherwise("unavailable")
    )


def psi_term(live_share: Column, ref_share: Column, floor: float = 1e-6) -> Column:
    """One bin's PSI contribution, both shares floored."""
    lv = F.greatest(F.coalesce(live_share, F.lit(0.0)), F.lit(floor))
    rv = F.greatest(F.coalesce(ref_share, F.lit(0.0)), F.lit(floor))
    return (lv - rv) * F.ln(lv / rv)


def logged_inputs_json(struct_col: Column, numeric_keys: list[str]) -> Column:
    """JSON object text of the model inputs with nulls kept; NaN in a numeric field is
    written as a bare NaN (to_json would quote it)."""
    text = F.to_json(struct_col, {"ignoreNullFields": "false"})
    keys = "|".join(numeric_keys)
    return F.regexp_replace(text, f'"({keys})":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")


def thousands(n: Column) -> Column:
    """Integer with thousands commas."""
    return F.format_number(n.cast("long"), 0)
