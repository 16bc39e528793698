"""Place-name resolution on Spark.

Resolves hand-typed city names on property listings to stable place codes
``(state, code)``, curates the lookup that does it, audits the result and
reports listings by place.  Every job is a DataFrame transformation built
from Spark's own functions; see the README for the module map.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
