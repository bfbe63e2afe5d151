"""Sources and sinks: the page API (saved or live) and message topics."""

from plume.sources.api import HttpPages, SavedResponses, api_page_scan, latest_answers, requested_pages
from plume.sources.topics import KafkaTopic, TopicFolder

__all__ = [
    "HttpPages",
    "KafkaTopic",
    "SavedResponses",
    "TopicFolder",
    "api_page_scan",
    "latest_answers",
    "requested_pages",
]
