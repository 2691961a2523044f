"""NumPy functions that combine two candidates on executors. See ``functions.vectors`` for the column equivalents."""

from collections.abc import Callable

import numpy as np

CombiningFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A name from COMBINERS, or any symmetric, element-wise function of two NumPy arrays.
Combiner = str | CombiningFunction

COMBINERS = {"avg": lambda a, b: (a + b) / 2, "min": np.minimum, "max": np.maximum}


def resolve_combiner(combiner: Combiner) -> CombiningFunction:
    """Look up a combiner by name, or return it unchanged if it is already callable."""
    validate_combiners(combiner)
    return combiner if callable(combiner) else COMBINERS[combiner]


def validate_combiners(*combiners: Combiner) -> None:
    """Fail fast with ``ValueError`` if a combiner name is unknown."""
    for combiner in combiners:
        if not callable(combiner) and combiner not in COMBINERS:
            raise ValueError(
                f"a combiner must be a function or one of {sorted(COMBINERS)}, not {combiner!r}"
            )
