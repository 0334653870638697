"""lapwise: lap-timing analytics on Spark.

Riders carry transponders; timing loops on a 250 m indoor track record every
passing.  lapwise turns those passings into clean laps, per-rider and
per-session metrics, rankings, report datasets and live leaderboards, as
plain DataFrame -> DataFrame functions that run unchanged on a laptop or a
large cluster.
"""

__version__ = "0.1.0"
