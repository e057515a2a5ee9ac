"""Models for yield forecasting, hunger risk, country typology and trend projection.

The models describe associations in reported and partly estimated data. They are intended for screening and do not
establish causation.
"""

SEED = 2026
