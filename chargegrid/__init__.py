"""chargegrid: a Spark-native warehouse for electric-vehicle listings.

Stored listing pages and staged listing files flow through a bronze layer
(raw strings with a surrogate key), a silver layer (manufacturer, vehicle and
specification tables with typed measures) and a gold layer (per-vehicle
metrics and a per-brand summary), ending in named analysis views.  Every step
is a DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
