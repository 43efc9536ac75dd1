"""Reading embedding columns into numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd


def valid_vectors(column: pd.Series) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and double-precision values of the usable vectors of a column.

    Null and empty vectors, vectors of zeros and those with a null or non-finite component are not.
    """
    places, found = [], []
    for k, v in enumerate(column):
        if v is not None and len(v):
            x = np.asarray(v, float)
            if np.isfinite(x).all() and x.any():
                places.append(k)
                found.append(x)
    return np.array(places, int), found
