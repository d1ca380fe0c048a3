"""Z-order (Morton) indices of tile keys, used to colocate neighboring tiles in storage."""

from verdigrid.functions.dates import utc_day

_SPACE_TIME_MASK = (1 << 20) - 1


def z_index(x: str = "x", y: str = "y") -> str:
    """Compute the 2D Z-order index, with bit i of ``x`` at position 2i and bit i of ``y`` at 2i + 1."""
    return _interleave_bits(x, y)


def z_index_by_day(x: str = "x", y: str = "y", timestamp: str = "instant") -> str:
    """Interleave the low 20 bits of ``x``, ``y`` and the UTC epoch day at positions 3i, 3i + 1 and 3i + 2."""
    return _interleave_bits(
        *(
            f"{coord} & {_SPACE_TIME_MASK}"
            for coord in (x, y, f"unix_date({utc_day(timestamp)})")
        )
    )


def _interleave_bits(*coords: str) -> str:
    # Parsing a binary string in base 2^n moves bit i to position n * i.
    base = 2 ** len(coords)
    spread_bits = (
        f"shiftleft(bigint(conv(bin({coord}), {base}, 10)), {offset})"
        for offset, coord in enumerate(coords)
    )
    return f"({' | '.join(spread_bits)})"
