"""starling: an incremental review warehouse built from composable Spark DataFrame operators.

Layers:
  raw (bronze)  - landed source rows with audit columns, append only
  clean (silver) - the latest landed batch, cleaned by declarative specs
  star (gold)   - type 1 / type 2 dimensions, bridges, a calendar and a versioned fact

Every operator is a DataFrame -> DataFrame function; nothing collects table data to the driver.
"""

__version__ = "0.1.0"
