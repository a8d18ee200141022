"""Column expressions built from Spark's built-in functions."""

from obsmart.functions.arrays import failed_codes, first_element_field, join_codes
from obsmart.functions.json import document_count, document_splitter, parse_payload, payload_json, payload_struct, split_documents, text_fields
from obsmart.functions.text import (
    city_label,
    city_slug,
    dash_if_null,
    fixed_decimal,
    is_hidden_file,
    landing_path,
    mask_query_parameter,
    plain_decimal,
    search_key,
    search_key_accepted,
    search_rejection_reason,
    search_text_length,
    trim_search_text,
)
from obsmart.functions.time import (
    epoch_to_timestamp,
    format_utc,
    iso_utc,
    seconds_between,
    utc_date,
    utc_wall_clock,
    whole_seconds_between,
)

__all__ = [
    "city_label",
    "city_slug",
    "dash_if_null",
    "document_count",
    "document_splitter",
    "epoch_to_timestamp",
    "failed_codes",
    "first_element_field",
    "fixed_decimal",
    "format_utc",
    "is_hidden_file",
    "iso_utc",
    "join_codes",
    "landing_path",
    "mask_query_parameter",
    "parse_payload",
    "payload_json",
    "payload_struct",
    "plain_decimal",
    "search_key",
    "search_key_accepted",
    "search_rejection_reason",
    "search_text_length",
    "seconds_between",
    "split_documents",
    "text_fields",
    "trim_search_text",
    "utc_date",
    "utc_wall_clock",
    "whole_seconds_between",
]
