"""proxiloc: proximity analytics on radio beacon readings with Spark.

Receivers ("sniffers") report the signal strength (RSSI, dBm; higher is
nearer) at which they hear radio beacons ("advertisers"). The library decodes
raw JSON readings, keeps those of known devices, scores every sniffer per
beacon and event-time window, picks the nearest sniffer, and maintains an
append-only location history plus a keyed current-location store.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

from proxiloc import constants

# The few operators that run Python on executors (Arrow-batched pandas
# functions) are shipped with their code, so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["constants"]
