"""Main-text extraction from web pages using the line-block distribution.

With its markup stripped, a page is a sequence of text lines and blank rows (``page_rows``). Summing their lengths over
a sliding window gives the distribution. A *surge* is a sum that reaches a given fraction of the page's maximum, and a
*dive* is a sum of zero. The article spans from the dive before the first surge to the dive after the last, so a short
paragraph, table or image in between does not truncate it. No shuffle is required.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import apply_text_kernel, expand_struct
from touchline.llm.page_rows import Page


@dataclass(frozen=True)
class LineBlockConfig:
    """The window size in rows, and the surge threshold as a fraction of the maximum window sum."""

    window_lines: int = 3
    surge_share: float = 0.15

    def surge_and_dive(self, lengths: Sequence[float]) -> slice:
        """Return the slice of rows from the first surge to the dive after the last; empty if there is no surge."""
        # Each sum covers the window ending at the previous row, which guarantees a dive at both ends.
        sums = np.convolve([0, *lengths, 0], np.ones(self.window_lines))
        surges = np.flatnonzero((sums > 0) & (sums >= self.surge_share * sums.max()))
        dives = np.flatnonzero(sums == 0)
        if not len(surges):
            return slice(0)
        return slice(
            dives[dives < surges[0]][-1],
            dives[dives > surges[-1]][0] - self.window_lines,
        )

    def extract(self, html: str) -> str:
        """Return the article's text blocks in document order, separated by blank lines."""
        rows = Page(html).rows(gap=self.window_lines)
        return "\n\n".join(
            row.text
            for row in rows[self.surge_and_dive([row.length for row in rows])]
            if row.text
        )


def extract_main_text(
    pages: DataFrame,
    config: LineBlockConfig = LineBlockConfig(),
    *,
    html_col: str = "html"
) -> DataFrame:
    """Add each page's article as ``text`` and its length in code points as ``n_chars``.

    Pages are parsed in full, however long or malformed. Null or empty pages and pages without an article yield an empty
    string, and ties between articles go to the first. All rows are kept, including duplicates, and empty input gives
    empty output. Other columns pass through, except that those named like an output column are replaced.
    """

    def extract_batch(html: pa.Array) -> dict:
        texts = [config.extract(page) for page in html.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return expand_struct(
        pages, apply_text_kernel(extract_batch, "text STRING, n_chars BIGINT", html_col)
    )
