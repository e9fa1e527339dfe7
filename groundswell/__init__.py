"""Batch and streaming detection of trending topics in a feed of event RSVPs, built on PySpark."""

from groundswell.session import open_session
from groundswell.settings import NEVER, Counting, Settings
from groundswell.storage.folders import Folder

__all__ = ["NEVER", "Counting", "Folder", "Settings", "open_session"]
