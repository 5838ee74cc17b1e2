"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each file reads the retail tables as views named after them and uses the
same defaults as the analyses: their default thresholds and, as the as-of
date, the latest transaction date of the purchase feed (today's UTC date
for staff).
The test suite compares every analysis with its file.
"""

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
