"""vaultwerk: a historized analytics warehouse built from Spark DataFrame operators.

Source extracts are stamped, quarantined and masked on ingest, loaded into
hash-keyed hubs, links and satellites, and derived into type-2 dimensions,
versioned facts and point-in-time tables. Every operator takes and returns
DataFrames, so Catalyst plans the whole load and Spark distributes it.
"""

__version__ = "0.1.0"
