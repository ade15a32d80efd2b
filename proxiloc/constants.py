"""Defaults shared by the operators; every one is also a keyword argument."""

# Address prefixes of the known devices: beacons (advertisers) and sniffers.
BEACON_PREFIX = "18:7a:93:"
SNIFFER_PREFIX = "b8:27:eb:"

# Tumbling event-time window of the nearest-sniffer job.
WINDOW = "10 seconds"

# A reading is late when published at or after its window end plus this delay.
LATENESS_DELAY = "10 seconds"

# How far the publish times of a stream may be out of order: windows stay open
# this much longer, so that redelivered and delayed messages still count.
DISORDER = "2 hours"

# Expiry of a written current location, in milliseconds (three minutes).
CURRENT_TTL_MS = 180_000

# Scoring methods of the nearest-sniffer job.
METHODS = ("mean", "median")

# The five keys every raw reading must hold.
READING_KEYS = ("rssi", "adv_addr", "adv_constructor", "sniffer_addr", "datetime")

# The three keys every stored current location must hold.
LOCATION_KEYS = ("sniffer_addr", "adv_addr", "datetime")

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range of instants a reading or a stored location may carry.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Rejection reasons of raw payloads, in the order they are checked.
REASON_NOT_OBJECT = "not_json_object"
REASON_MISSING_KEY = "missing_key"
REASON_RSSI_RANGE = "rssi_out_of_range"
REASON_DATETIME_RANGE = "datetime_out_of_range"
REASON_NOT_NUMERIC = "not_numeric"

# Reasons a stored current location cannot be read.
STORE_NOT_OBJECT = "not_json_object"
STORE_MISSING_FIELD = "missing_field"
STORE_DATETIME_RANGE = "datetime_out_of_range"
