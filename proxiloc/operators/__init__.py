"""DataFrame -> DataFrame operators; the same functions serve batch and streaming."""

from proxiloc.operators.decode import (
    assign_event_time,
    classify_payloads,
    coerce_fields,
    decode_readings,
    payload_texts,
    rejected_payloads,
    rejects_by_reason,
    seconds_to_timestamps,
)
from proxiloc.operators.history import (
    current_from_history,
    current_pairs,
    encode_locations,
    history_conflicts,
    history_dedup,
    history_rows,
    history_updates,
    latest_per_beacon,
    with_seconds,
)
from proxiloc.operators.readings import (
    drop_late,
    filter_devices,
    is_late,
    late_messages,
    late_readings,
    stamp_windows,
    tumbling_windows,
)
from proxiloc.operators.scoring import (
    group_by_beacon,
    method_disagreement,
    nearest_sniffer,
    nearest_sniffer_as_written_median,
    samples_by_sniffer,
    sniffer_scores,
    sorted_samples,
    strongest_sniffer,
)
from proxiloc.operators.store import (
    current_store_problems,
    decode_locations,
    decode_store,
    expire_current,
    location_updates,
    lookup_current,
    publish_current,
    upsert_latest,
)

__all__ = [
    "assign_event_time",
    "classify_payloads",
    "coerce_fields",
    "current_from_history",
    "current_pairs",
    "current_store_problems",
    "decode_locations",
    "decode_readings",
    "decode_store",
    "drop_late",
    "encode_locations",
    "expire_current",
    "filter_devices",
    "group_by_beacon",
    "history_conflicts",
    "history_dedup",
    "history_rows",
    "history_updates",
    "is_late",
    "late_messages",
    "late_readings",
    "latest_per_beacon",
    "location_updates",
    "lookup_current",
    "method_disagreement",
    "nearest_sniffer",
    "nearest_sniffer_as_written_median",
    "payload_texts",
    "publish_current",
    "rejected_payloads",
    "rejects_by_reason",
    "samples_by_sniffer",
    "seconds_to_timestamps",
    "sniffer_scores",
    "sorted_samples",
    "stamp_windows",
    "strongest_sniffer",
    "tumbling_windows",
    "upsert_latest",
    "with_seconds",
]
