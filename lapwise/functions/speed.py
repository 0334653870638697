"""Speed and distance from lap times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.config import TRACK_LENGTH_M


def speed_mps(lap_time, track_length_m: float = TRACK_LENGTH_M) -> Column:
    """Lap speed in m/s; NULL for a missing or zero lap time."""
    lap_time = F.col(lap_time) if isinstance(lap_time, str) else lap_time
    return F.try_divide(F.lit(track_length_m), lap_time)


def speed_kph(lap_time, track_length_m: float = TRACK_LENGTH_M) -> Column:
    """Lap speed in km/h; 0 for a missing or zero lap time, as the speed chart shows it."""
    return F.coalesce(speed_mps(lap_time, track_length_m) * F.lit(3.6), F.lit(0.0))


def total_distance_m(laps, track_length_m: float = TRACK_LENGTH_M) -> Column:
    """Distance ridden for a number of laps."""
    laps = F.col(laps) if isinstance(laps, str) else laps
    return laps.cast("double") * F.lit(track_length_m)
