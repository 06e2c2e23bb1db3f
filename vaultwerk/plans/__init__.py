"""Query plans over the shop warehouse: table builds, reports, checks."""
