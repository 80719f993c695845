"""Timing policy of the windowed totals.

All durations are in milliseconds.  ``early_ms`` and ``late_ms`` are the
delays after the first not-yet-reported entry of a pane at which an early
(before the window ends) or a late (after it ends) revision is published.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WindowPolicy:
    window_ms: int = 60_000
    lateness_ms: int = 180_000
    early_ms: int = 12_000
    late_ms: int = 54_000

    def __post_init__(self) -> None:
        if self.window_ms <= 0:
            raise ValueError("window_ms must be positive")
        if self.lateness_ms < 0 or self.early_ms < 0 or self.late_ms < 0:
            raise ValueError("lateness and firing delays must not be negative")

    @classmethod
    def from_seconds(
        cls,
        window_s: int = 60,
        lateness_s: int = 180,
        early_fraction: float = 0.2,
        late_fraction: float = 0.9,
    ) -> "WindowPolicy":
        """Build a policy the way the processor's options do.

        The firing delays are fractions of the window, truncated to whole
        seconds, so a 4 s window with the default fractions has no early delay.
        """
        return cls(
            window_ms=window_s * 1000,
            lateness_ms=lateness_s * 1000,
            early_ms=int(window_s * early_fraction) * 1000,
            late_ms=int(window_s * late_fraction) * 1000,
        )

    def scaled(self, factor: int) -> "WindowPolicy":
        return WindowPolicy(
            self.window_ms * factor,
            self.lateness_ms * factor,
            self.early_ms * factor,
            self.late_ms * factor,
        )


# One-minute windows, three minutes of lateness, early revisions 12 s and late
# corrections 54 s after the first unreported entry.
DEFAULT_POLICY = WindowPolicy()

# The same rules on one-hour windows with three hours of lateness.
HOURLY_POLICY = DEFAULT_POLICY.scaled(60)

# Wider windows with lateness and firing delays in the same proportion, to compare before a change.
COMPARED_POLICIES = (DEFAULT_POLICY, DEFAULT_POLICY.scaled(5), DEFAULT_POLICY.scaled(15))
