"""Where data comes from and goes to: Parquet tables, TSV folders, landed feed
responses, the alert store, and the shared working folder."""

from roadpulse.sources.polls import read_polls
from roadpulse.sources.tables import read_table
from roadpulse.sources.workspace import ensure_checkpoint_dir, work_dir

__all__ = [
    "ensure_checkpoint_dir",
    "read_polls",
    "read_table",
    "work_dir",
]
