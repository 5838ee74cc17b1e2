"""Connected components, with the tables of all passes in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.llm.storage import stored
from basketry.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each end of a link in ``a`` and ``b``."""
    return components.connected_components(links, stored)
