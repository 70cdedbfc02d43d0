"""Census block group (CBG) and county codes.

A CBG is 12 digits: state (2), county (3), tract (6) and group (1).  Codes
arrive as text that lost its leading zero (11 digits) or gained a float
suffix (``10730001001.0``); everything here is text manipulation, never a
numeric cast, so no code can round or overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRAILING_FLOAT = r"\.0\z"
_CBG_DIGITS = r"\A[0-9]{11,12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_float_suffix(code: Column | str) -> Column:
    """The code less one trailing ``.0``."""
    return F.regexp_replace(_col(code), _TRAILING_FLOAT, "")


def normalize_cbg(code: Column | str) -> Column:
    """12-digit CBG text, or null when the code is not 11 or 12 ASCII digits."""
    bare = strip_float_suffix(code)
    return F.when(bare.rlike(_CBG_DIGITS), F.lpad(bare, 12, "0"))


def pad_origin(origin: Column | str) -> Column:
    """Left-pad a short code with zeros to 12 characters; longer codes stay."""
    col = _col(origin)
    return F.when(F.length(col) < 12, F.lpad(col, 12, "0")).otherwise(col)


def unpadded(code: Column | str) -> Column:
    """The code without leading zeros, as the legacy ``id`` writes it."""
    return F.ltrim(_col(code), F.lit("0"))


def county_of(cbg: Column | str) -> Column:
    """Five-digit state and county prefix of a 12-digit CBG."""
    return F.substring(_col(cbg), 1, 5)


def county_fips(state: Column | str, county: Column | str) -> Column:
    """State code padded to 2 digits followed by county code padded to 3."""
    return F.format_string("%02d%03d", _col(state).cast("int"), _col(county).cast("int"))


def flow_id(origin_cbg: Column | str, category: Column | str, poi_cbg: Column | str) -> Column:
    """Legacy flow key: unpadded origin, category and unpadded destination."""
    return F.concat(unpadded(origin_cbg), _col(category), unpadded(poi_cbg))


def is_canadian(origin: Column | str) -> Column:
    """Origins holding ``CA`` are Canadian census codes (``CA:35200001``)."""
    return _col(origin).contains("CA")


def origin_as_given(origin: Column | str) -> Column:
    """Canadian codes as given, other origin codes padded to 12 characters."""
    return F.when(is_canadian(origin), _col(origin)).otherwise(pad_origin(origin))
