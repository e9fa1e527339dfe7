"""Configuration for topic counting, retention and ranking."""

import math
import re
from dataclasses import dataclass
from enum import StrEnum

from groundswell.functions.clock import MINUTE_MS

NEVER = 2**61
"""A sentinel value large enough to disable the idle timeout."""

# Accepted formats for user-supplied integers and decimals.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


class Counting(StrEnum):
    """How a "yes" RSVP contributes to a batch ranking."""

    EVERY_TOPIC = "every-topic"
    """Add the RSVP's weight once to each group topic and to the event name."""

    FIRST_TOPIC = "first-topic"
    """Add the RSVP's weight once to the first group topic, or to the event name if there is none."""

    WINDOWED = "windowed"
    """Like ``FIRST_TOPIC``, but add the weight for every minute the RSVP is in the sliding window."""


@dataclass(frozen=True)
class Settings:
    """Parameters for counting, retaining and ranking topics.

    Attributes:
        top_n: maximum number of entries in the published ranking.
        last_days: days of hourly attendance to retain, in addition to the current hour.
        decay: time-decay exponent for hourly buckets; 0 ranks by total attendance.
        idle_timeout_ms: a topic's state expires when it is idle for longer than this.
        repeat_window_ms: deduplication window for mentions in streaming jobs. Also the sliding
            window duration for windowed counting, which has one-minute granularity.
    """

    top_n: int = 10
    last_days: int = 1
    decay: float = 1.0
    idle_timeout_ms: int = 70 * MINUTE_MS
    repeat_window_ms: int = 10 * MINUTE_MS

    def __post_init__(self) -> None:
        for name in ("top_n", "last_days"):
            if getattr(self, name) < 0:
                raise ValueError(
                    f"{name} must not be negative, got {getattr(self, name)}"
                )
        for name in ("idle_timeout_ms", "repeat_window_ms"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        if not math.isfinite(self.decay):
            raise ValueError(f"decay must be finite, got {self.decay}")

    @classmethod
    def from_text(
        cls, top_n: str | None, last_days: str | None, decay: str | None
    ) -> "Settings":
        """Parse settings from strings, using defaults for values that are not 32-bit integers or finite decimals."""

        def parse_int(text: str | None, default: int) -> int:
            return (
                int(text)
                if re.fullmatch(INTEGER_PATTERN, text or "")
                and abs(float(text)) < 2**31
                else default
            )

        is_decimal = re.fullmatch(DECIMAL_PATTERN, decay or "") and math.isfinite(
            float(decay)
        )
        return cls(
            parse_int(top_n, cls.top_n),
            parse_int(last_days, cls.last_days),
            float(decay) if is_decimal else cls.decay,
        )

    @property
    def kept_hours(self) -> int:
        """Maximum age of a retained bucket, in hours."""
        return 24 * self.last_days


TOP_20_SETTINGS = Settings(top_n=20)
"""Settings for the built-in jobs: top 20 topics, one-day retention, decay 1."""

PRODUCTION_CHANNELS = "live,mirror"
"""The broker channels that carry production traffic."""
