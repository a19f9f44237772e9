"""lodestar: incremental table loading and data-quality checks on Spark.

The library loads records newer than a high watermark into a type-1 dimension,
with staging by run, a run audit log, a reporting view and uniqueness checks.
Every step is a DataFrame operator built from Spark's own expressions; an
exoplanet catalogue (see ``lodestar.spec``) is the worked example.
"""

from lodestar.spec import EXOPLANETS, EntitySpec

__all__ = ["EXOPLANETS", "EntitySpec"]
