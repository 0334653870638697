"""Display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_two_decimals(c) -> Column:
    """A difference with an explicit sign and two decimals; zero shows as ``+0.00``."""
    c = F.col(c) if isinstance(c, str) else c
    # Adding 0.0 turns -0.0 into 0.0, so an exact zero always gets a plus sign.
    return F.format_string("%+.2f", c + F.lit(0.0))


def laps_label(transponder_id, laps) -> Column:
    """``id (n laps)`` as shown on the podium."""
    transponder_id = F.col(transponder_id) if isinstance(transponder_id, str) else transponder_id
    laps = F.col(laps) if isinstance(laps, str) else laps
    return F.concat(transponder_id, F.lit(" ("), laps.cast("string"), F.lit(" laps)"))
