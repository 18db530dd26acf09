"""Registry of the reference SQL kept beside each query: query name -> DuckDB SQL."""

from __future__ import annotations

from lotline.plans import acquire, explore, modelling, neighbourhood, profiling, transfer
from lotline.streaming import jobs


def _collect(*modules) -> dict[str, str]:
    out = {}
    for m in modules:
        for name, value in vars(m).items():
            if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
                out[name[:-4].lower()] = value
    return out


ORACLE_SQL: dict[str, str] = _collect(profiling, acquire, transfer, modelling, explore, neighbourhood, jobs)
