"""The equivalent SQL statements of the jobs, gathered by query name.

Each statement is DuckDB SQL over the source tables registered as views under
their own names; it lives beside its job in the plans modules.
"""

from agripanel.plans import exploration, figures, modeling, outlier_jobs, quality, reports, requests, training_views

EQUIVALENT_SQL: dict[str, str] = {
    **quality.EQUIVALENT_SQL,
    **exploration.EQUIVALENT_SQL,
    **outlier_jobs.EQUIVALENT_SQL,
    **training_views.EQUIVALENT_SQL,
    **modeling.EQUIVALENT_SQL,
    **reports.EQUIVALENT_SQL,
    **figures.EQUIVALENT_SQL,
    **requests.EQUIVALENT_SQL,
}
