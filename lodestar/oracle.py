"""Reference SQL gathered from beside each query's code, keyed by query name."""

from lodestar.operators import history, merge, profile, quality, reports, runlog, upkeep

ORACLE_SQL = {}
for _module in (quality, runlog, reports, history, merge, profile, upkeep):
    ORACLE_SQL.update(_module.REFERENCE_SQL)
