"""Ranking snapshots and the sinks that print and store them.

A sink is any callable that takes a ``Ranking``. The same ranking may be redelivered after a failure;
sinks can deduplicate on ``as_of``.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from groundswell.storage.folders import Folder

ENTRY_SCHEMA = "rank int, topic string, trend bigint"

# Printed above and below the timestamp in console output.
_SEPARATOR_LINE = "-------------------------------------------"


@dataclass(frozen=True)
class Ranking:
    """A ranking snapshot from one refresh. Entries have ``rank``, ``topic`` and ``trend``, sorted by rank."""

    as_of: int
    entries: list[dict]

    @property
    def key(self) -> str:
        """The ``as_of`` timestamp, zero-padded so keys sort chronologically."""
        return f"{self.as_of:015d}"

    @property
    def document(self) -> str:
        """The ranking serialized as single-line JSON."""
        return json.dumps({"as_of": self.as_of, "entries": self.entries})


RankingSink = Callable[[Ranking], None]


def print_with_timestamp(time_ms: int, text: str) -> None:
    """Print text with a timestamp header."""
    print(
        _SEPARATOR_LINE,
        f"Time: {time_ms} ms",
        _SEPARATOR_LINE,
        text,
        "",
        sep="\n",
        flush=True,
    )


def print_ranking(ranking: Ranking) -> None:
    """Print the ranked topic names to the console, one per line, without scores."""
    print_with_timestamp(
        ranking.as_of, "\n".join(entry["topic"] for entry in ranking.entries)
    )


class RankingFolderSink:
    """A sink that writes each ranking to an immutable ``<as_of>.json`` file.

    The folder can also be served as static files or used in place of a caching service.
    """

    def __init__(self, folder: Folder):
        self._folder = folder.create()

    def __call__(self, ranking: Ranking) -> None:
        self.put(ranking.key, ranking.document)

    def put(self, key: str, document: str) -> None:
        """Write a ranking atomically under its key, so readers never see a partial file."""
        self._folder.publish_text(f"{key}.json", document)

    def latest(self) -> DataFrame:
        """Return the entries of the ranking with the latest ``as_of``."""
        filenames = (name for name in self._folder.names() if name.endswith(".json"))
        latest_filename = max(
            filenames, key=lambda name: int(name.removesuffix(".json")), default=""
        )
        return self._read(self._folder / latest_filename).drop("as_of")

    def history(self) -> DataFrame:
        """Return the entries of all rankings, each with its ``as_of``."""
        return self._read(self._folder)

    @staticmethod
    def _read(source: Folder) -> DataFrame:
        documents = source.spark.read.json(
            source.path, f"as_of bigint, entries array<struct<{ENTRY_SCHEMA}>>"
        )
        return documents.selectExpr("as_of", "inline(entries)")
