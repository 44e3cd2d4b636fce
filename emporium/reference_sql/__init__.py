"""Reference SQL, for DuckDB, stating what each query returns.

``silver_layer.sql`` rebuilds the bronze, cleaned and silver tables and the shared
facts from the raw tables (registered as views under their own names), with money
in whole cents; each ``<query>.sql`` selects one query's rows from those tables.
Used by the tests to check the Spark queries on small data.
"""

from __future__ import annotations

from importlib import resources

SILVER_LAYER = "silver_layer.sql"
# Exact counterparts of approximate queries: the tests allow the stated error.
EXACT_COUNTERPARTS = {
    "approx_distinct_customers_by_state": "exact_distinct_customers_by_state",
    "active_customers_job": "exact_active_customers",
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def query_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != SILVER_LAYER
        and p.name[: -len(".sql")] not in EXACT_COUNTERPARTS.values()
    )


def reference_query(name: str) -> str:
    """Full SQL text of query ``name``: the shared layer followed by its select."""
    return _read(SILVER_LAYER) + _read(f"{name}.sql")


def reference_queries() -> dict[str, str]:
    return {name: reference_query(name) for name in query_names()}
