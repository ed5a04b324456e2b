"""Text and identifier columns: message bytes as text, vehicle id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fleet vehicle ids: the prefix FLT- and ten ASCII digits.
VEHICLE_ID_PATTERN = r"^FLT-[0-9]{10}\z"


def utf8_text(col: Column | str) -> Column:
    """Bytes read as UTF-8; each maximal invalid sequence becomes U+FFFD. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def one_json_value(text: Column) -> Column:
    """True when the text is exactly one valid JSON value; a bare ``NaN`` counts as a number.

    Spark's JSON functions read the first value of a text and ignore what
    follows it. Inside an array, anything but one value is an error or a
    second element.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(whole) == 1, F.lit(False))


def valid_vehicle_id(col: Column | str = "vehicleId", pattern: str = VEHICLE_ID_PATTERN) -> Column:
    """True when the id matches the fleet pattern exactly; NULL ids give false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(pattern), F.lit(False))


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text."""
    return F.md5(text.cast("binary"))
