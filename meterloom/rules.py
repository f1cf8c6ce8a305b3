"""Default data quality thresholds, shared by the batch and streaming jobs."""

# Time zone of meter timestamps.
LOCAL_ZONE = "Europe/Oslo"

# A value more than this many sample standard deviations from its node's mean is a spike.
SPIKE_SIGMAS = 3.0

# Minimum sample size of a baseline mean and standard deviation before later readings are tested against them.
MIN_HISTORY_VALUES = 24

# More consecutive zero readings than this suggest an outage or a failed meter.
MAX_NORMAL_ZEROS = 6

# Gaps up to this length are treated as transmission failures and may be interpolated.
SHORT_GAP_HOURS = 24

# A reading is due this long after its event time. A node that sends nothing for longer is considered silent.
DUE_HOURS = 6

# Streaming jobs quarantine rows that arrive more than this long after their event time.
LATE_HOURS = 48

# Maximum plausible magnitude of a reading, used when the asset register has no valid limit.
DEFAULT_LIMIT_KWH = 1000.0

# Outdoor temperature below which buildings are heated, and load rises as it gets colder.
HEATING_BASE_TEMP_C = 17.0


class InvalidParameterError(ValueError):
    """Raised when a threshold or other job parameter is invalid."""
