"""shopflow: Spark jobs for an online shop's transaction tables and streams.

The package reads and writes the shop's CSV, JSON Lines, Parquet and message
streams, builds sales and payment reports, finds similar transactions with an
exact nearest-neighbour search, flags possible duplicates with Bloom filters,
and prepares tables for sharing with k-anonymity, l-diversity, masking,
Laplace noise and randomized response.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst prunes, pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
