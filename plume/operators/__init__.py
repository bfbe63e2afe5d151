"""DataFrame-to-DataFrame operators. They work on batch and streaming input."""

from plume.operators.filters import (
    filter_has_geo,
    filter_lookback,
    filter_ok_responses,
    has_geo,
    status_accepted,
    within_lookback,
)
from plume.operators.pages import (
    build_request_url,
    expand_pages,
    explode_results,
    lookback_cutoff,
    parse_envelope,
)
from plume.operators.records import (
    conform_measurement,
    decode_payload,
    describe_measurement,
    encode_measurement,
    encode_passthrough,
    flatten_measurement,
    loose_readings,
    once_per_position,
    parse_measurement,
    parse_measurement_loose,
    typed_readings,
)

__all__ = [
    "build_request_url",
    "conform_measurement",
    "decode_payload",
    "describe_measurement",
    "encode_measurement",
    "encode_passthrough",
    "expand_pages",
    "explode_results",
    "filter_has_geo",
    "filter_lookback",
    "filter_ok_responses",
    "flatten_measurement",
    "has_geo",
    "lookback_cutoff",
    "loose_readings",
    "once_per_position",
    "parse_envelope",
    "parse_measurement",
    "parse_measurement_loose",
    "status_accepted",
    "typed_readings",
    "within_lookback",
]
