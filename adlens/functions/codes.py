"""Code tables: report labels and profile tags.

Labels and tags are output data and are kept exactly as the ad platform
prints them, including the spelling 'Andriod', the full-width digits in the
network tags and the shorter carrier codes.  The carrier codes 1 and 3 are
swapped between the report labels and the profile tags; both tables are kept
and callers may pass their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels.
REPORT_CARRIER = {1: "电信", 2: "联通", 3: "移动"}       # from ispid
REPORT_DEVICE_TYPE = {1: "手机", 2: "平板"}              # from devicetype
REPORT_OS = {1: "Andriod", 2: "IOS", 3: "wp"}            # from client
REPORT_NETWORKS = ("2G", "3G", "4G", "WiFi")             # networkmannername kept as is
REPORT_OTHER = "其他"                                    # any other value

# Profile tags.
TAG_OS = {1: "Andriod_D00010001", 2: "IOS_D00010002", 3: "WinPhone_D00010003"}
TAG_OS_OTHER = "其它D00010004"
TAG_NETWORK = {1: "WIFI_D00020001", 2: "４G_D00020002", 3: "３G_D00020003", 4: "2G_D00020004"}
TAG_NETWORK_OTHER = "_D00020005"
TAG_CARRIER = {1: "移动_D0003001", 2: "联通_D0003002", 3: "电信_D0003003"}
TAG_CARRIER_OTHER = "_D00030004"


def map_code(col: Column | str, table: Mapping[int, str], default: str) -> Column:
    """CASE over an integer code; NULL and unlisted codes give ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, text in table.items():
        expr = (F.when(c == code, F.lit(text)) if expr is None
                else expr.when(c == code, F.lit(text)))
    return expr.otherwise(F.lit(default))


def network_label(col: Column | str) -> Column:
    """networkmannername when exactly one of the listed names, else other."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*REPORT_NETWORKS), c).otherwise(F.lit(REPORT_OTHER))
