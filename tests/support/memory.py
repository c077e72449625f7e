"""Peak memory measurement for code running in the current process."""

import tracemalloc
from collections.abc import Callable


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and the peak bytes allocated for Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
