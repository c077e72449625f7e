"""Registry of independent reference implementations for the deterministic jobs."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import partial

import touchline
from tests.brute_force import dense_styles, dimensions, provider, seasons, site
from tests.support.compare import sql_rows
from touchline.jobs import JOBS

ReferenceRegistry = dict[str, Callable[[str], list[dict]]]

_SQL_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.walk_packages(touchline.__path__, "touchline.")
    if module.name.endswith("_sql")
]

# References are discovered by name: SQL constants use the upper-cased job name, brute-force functions the job name.
SQL_REFERENCES: ReferenceRegistry = {
    name: partial(sql_rows, query=getattr(module, name.upper()))
    for name in JOBS
    for module in _SQL_MODULES
    if hasattr(module, name.upper())
}
BRUTE_FORCE_REFERENCES: ReferenceRegistry = {
    name: getattr(module, name)
    for name in JOBS
    for module in (dense_styles, dimensions, provider, seasons, site)
    if hasattr(module, name)
}
REFERENCES = SQL_REFERENCES | BRUTE_FORCE_REFERENCES
