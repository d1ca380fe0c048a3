"""Color ramps defined by ascending class breaks, each with an unsigned 0xRRGGBBAA color."""

import math
import re
from dataclasses import dataclass
from typing import Self

from verdigrid.functions.sql import double_literal

# Built-in NDVI ramps, as upper_bound:color pairs.
GREENS = "0:ffffe5ff;0.1:f7fcb9ff;0.2:d9f0a3ff;0.3:addd8eff;0.4:78c679ff;0.5:41ab5dff;0.6:238443ff;0.7:006837ff;1:004529ff"
HIGH_CONTRAST = (
    "0:010015ff;0.1:010060ff;0.2:2f01faff;0.3:fa00d3ff;0.4:fb0071ff;0.5:fb4321ff;"
    "0.6:fae301ff;0.7:a2c800ff;0.8:56c800ff;0.9:04c900ff;1:4c4c4cff"
)

TRANSPARENT = 0


@dataclass(frozen=True)
class ColorRamp:
    """A mapping from values to colors, where each break is the inclusive upper bound of its class."""

    breaks: tuple[tuple[float, int], ...]

    def __post_init__(self) -> None:
        bounds = [bound for bound, _ in self.breaks]
        if (
            not bounds
            or bounds != sorted(set(bounds))
            or not all(map(math.isfinite, bounds))
        ):
            raise ValueError(
                f"A ramp needs finite, distinct, rising bounds, not {bounds}"
            )

    @classmethod
    def parse(cls, spec: str) -> Self:
        """Parse a ``break:rrggbbaa;break:rrggbbaa`` string. Breaks may be in any order."""
        breaks = []
        for entry in filter(str.strip, spec.split(";")):
            match = re.fullmatch(r"([^:]+):\s*([0-9a-fA-F]{8})\s*", entry)
            if match is None:
                raise ValueError(f"{entry!r} isn't of the form break:rrggbbaa")
            breaks.append((float(match[1]), int(match[2], 16)))
        return cls(tuple(sorted(breaks)))

    def color_of(self, value: str) -> str:
        """Return a SQL expression for the color of ``value``. No-data and values above the last break are transparent."""
        colors = [*(color for _, color in self.breaks), TRANSPARENT]

        def build_binary_search(low: int, high: int) -> str:
            if low == high:
                return f"{colors[low]}L"
            mid = (low + high) // 2
            bound = double_literal(self.breaks[mid][0])
            return f"IF({value} <= {bound}, {build_binary_search(low, mid)}, {build_binary_search(mid + 1, high)})"

        return build_binary_search(0, len(self.breaks))
