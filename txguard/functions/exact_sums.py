"""Exact sums of doubles that support addition and subtraction without rounding error.

A window total is the sum of values that entered the window minus the sum of those that left. In floating
point, one huge amount would cost all later windows precision, and an empty window would not sum to zero.
Each double is therefore split at fixed bit positions into a few integers (limbs). Limbs are summed as
``bigint``, which is exact and order-independent, and only the final totals are converted back to a double.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf, ldexp

from txguard.functions.scalars import literal

_MANTISSA_BITS = 53
_LOWEST_BIT = -1074
_HIGHEST_BIT = 1023


def binary_exponent(expr: str) -> str:
    """Return the binary exponent of a finite number, accurate to within one, or null for zero."""
    return f"int(floor(log2(abs({expr}))))"


@dataclass(frozen=True)
class Limbs:
    """Fixed-point layout in which limb ``i`` holds ``bits`` bits starting at ``2 ** starts[i]``."""

    starts: tuple[int, ...]
    bits: int

    @classmethod
    def covering(cls, exponents: Iterable[int], n_rows: int) -> "Limbs":
        """Return the fewest limbs that cover these binary exponents and can sum ``n_rows`` without overflow."""
        bits = min(_MANTISSA_BITS, 62 - n_rows.bit_length())
        used_bits = {
            bit
            for exponent in exponents
            for bit in range(
                max(exponent - _MANTISSA_BITS, _LOWEST_BIT),
                min(exponent + 1, _HIGHEST_BIT) + 1,
            )
        }
        starts: list[int] = []
        for bit in sorted(used_bits):
            if not starts or bit >= starts[-1] + bits:
                starts.append(bit)
        return cls(tuple(starts or [0]), bits)

    def split(self, expr: str) -> list[str]:
        """Split a finite number into one ``bigint`` expression per limb."""
        return [
            f"bigint({expr} % {_power_of_two(start + self.bits)} / {_power_of_two(start)})"
            for start in self.starts
        ]

    def combine(self, totals: Sequence[str]) -> str:
        """Combine the per-limb totals into a double."""
        return (
            "("
            + " + ".join(
                f"{total} * {_power_of_two(start)}"
                for total, start in zip(totals, self.starts)
            )
            + ")"
        )


def _power_of_two(exponent: int) -> str:
    return literal(ldexp(1.0, exponent) if exponent <= _HIGHEST_BIT else inf)
