"""Difference covers: small residue sets whose differences span every residue modulo a period."""

from dataclasses import dataclass

import numpy as np

# Singer perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


@dataclass(frozen=True)
class DifferenceCover:
    """A residue set such that any two positions are covered after some common shift < ``period``."""

    period: int
    residues: tuple[int, ...]

    @classmethod
    def up_to(cls, max_period: int) -> "DifferenceCover":
        """Return the sparsest cover whose period is at most ``max_period``."""
        period = max(
            period for period in DIFFERENCE_COVERS if period <= max(1, max_period)
        )
        return cls(period, DIFFERENCE_COVERS[period])

    def covered(self, length: int) -> np.ndarray:
        """Return a boolean mask of the covered positions in ``range(length)``."""
        return np.resize(np.isin(np.arange(self.period), self.residues), length)

    def shifts(self) -> np.ndarray:
        """Return a lookup table of the smallest shift that moves each residue pair into the cover."""
        offsets = np.arange(self.period)
        is_covered = self.covered(2 * self.period)[offsets[:, None] + offsets]
        return (is_covered[:, None] & is_covered[None]).argmax(axis=2)
