"""Track parameters and metric defaults shared by every operator."""

from datetime import datetime, timezone

# Valid lap times in seconds, both bounds inclusive.
LAP_TIME_MIN_S = 13.0
LAP_TIME_MAX_S = 50.0

# The start/finish loop: a passing there with a lap time is a lap.
FINISH_LOOP = "L01"

# The seven timing loops of the track, in track order.
LOOPS = ["L01", "L02", "L03", "L04", "L05", "L06", "L07"]

# Metres from each loop to the next; the last stretch ends at the finish.
SECTOR_LENGTHS_M = [35, 15, 57, 43, 10, 72, 18]

# Length of one lap in metres.
TRACK_LENGTH_M = 250.0

# Outlier fences are q1 - k * iqr and q3 + k * iqr, both ends included.
FENCE_IQR_FACTOR = 1.5

# Consistency award: riders need strictly more than this many laps ...
CONSISTENCY_MIN_LAPS = 10
# ... the rolling standard deviation spans this many laps ...
CONSISTENCY_WINDOW = 20
# ... and the lowest coefficient of variation is picked among this many riders.
CONSISTENCY_SHORTLIST = 5

# The rolling maximum of acceleration spans this many laps.
ACCELERATION_WINDOW = 5

# Leaderboard paging, fastest-lap list and podium sizes.
PAGE_SIZE = 10
TOP_FASTEST = 5
PODIUM_SIZE = 3

# Laps are judged in blocks of this many passings of a session, by the laps so far once there are this many.
JUDGED_PASSINGS = 500
MIN_HISTORY_LAPS = 100

# A live session is seeded from this many of its first arrived rows.
SEED_ROWS = 1000

# A rider this many seconds behind another at a timing loop rides in the slipstream.
SLIPSTREAM_GAP_S = 1.0

# Distances in metres, whole laps each, over which a season's best times are kept.
BEST_DISTANCES_M = [1000, 3000, 4000]

# Gaussian speed smoothing: sigma in laps and kernel radius (4 sigma).
GAUSSIAN_SIGMA = 1.0
GAUSSIAN_RADIUS = 4

# Date window applied when the wide timing export is landed as passings.
INGEST_WINDOW_START_MS = int(datetime(2025, 2, 1, tzinfo=timezone.utc).timestamp() * 1000)
INGEST_WINDOW_END_MS = int(datetime(2025, 3, 16, tzinfo=timezone.utc).timestamp() * 1000)

# Event name written on passings landed from the hosted timing table.
POLLER_EVENT_NAME = "Vlaamse wielerschool"

# Column order of the recorder's CSV header (14 fields) and the poller's (7 fields).
RECORDER_HEADER = [
    "transponder_id", "loop", "utcTimestamp", "utcTime", "lapTime", "lapSpeed",
    "maxSpeed", "cameraPreset", "cameraPan", "cameraTilt", "cameraZoom",
    "eventName", "recSegmentId", "trackedRider",
]
POLLER_HEADER = [
    "transponder_id", "loop", "utcTimestamp", "utcTime", "lapTime", "eventName",
    "trackedRider",
]
