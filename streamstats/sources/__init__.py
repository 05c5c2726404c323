"""Table readers, file and Kafka sources, sinks and run folders."""

from streamstats.sources.tables import (
    MESSAGE_ID,
    MESSAGES_SCHEMA,
    TRAINING_COLUMNS,
    TRAINING_SCHEMA,
    read_messages,
    read_neighborhoods,
    read_table,
    read_training_extract,
    table_path,
)
from streamstats.sources.workspace import checkpoint_root, run_folder

__all__ = [
    "MESSAGE_ID",
    "MESSAGES_SCHEMA",
    "TRAINING_COLUMNS",
    "TRAINING_SCHEMA",
    "checkpoint_root",
    "read_messages",
    "read_neighborhoods",
    "read_table",
    "read_training_extract",
    "run_folder",
    "table_path",
]
