"""meteomart: a Spark warehouse for hourly meteorological polls.

Raw JSON responses are flattened and validated, kept as a
deduplicated observation history with city and condition dimensions, and
published per city's finished local day as a star schema with daily
rollups. Every step is a DataFrame-to-DataFrame function built on Spark's
built-in operators, so Catalyst plans it and the work scales with the data.
"""

__all__ = ["schemas"]
