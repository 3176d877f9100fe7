"""Message topics backed by Kafka or by Parquet files."""

from collections.abc import Mapping

from landfall.runtime.reporting import require_settings
from landfall.sources.topics.base import (
    Offsets,
    Place,
    StreamStart,
    Topic,
    offsets_from_json,
)
from landfall.sources.topics.files import FileTopic
from landfall.sources.topics.kafka import KafkaTopic

__all__ = [
    "FileTopic",
    "KafkaTopic",
    "Offsets",
    "Place",
    "StreamStart",
    "Topic",
    "offsets_from_json",
    "open_topic",
]


def open_topic(
    address: str, name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a `KafkaTopic` for a ``kafka://host:port,...`` address, or a `FileTopic` for a directory."""
    require_settings(address=address, topic=name)
    if address.startswith("kafka://"):
        return KafkaTopic(address.removeprefix("kafka://"), name, options or {})
    return FileTopic(address, name)
