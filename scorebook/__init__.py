"""scorebook: ball-by-ball cricket records as Spark DataFrame jobs.

Nested match documents (one per match) are flattened into match, delivery and
registry tables, enriched into a one-row-per-delivery wide table, modelled as a
star schema, and summarised by a set of reporting queries. Every step is a
function from DataFrames to DataFrames, so Catalyst plans the whole job; I/O
lives at the edges in ``sources`` and ``plans``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
